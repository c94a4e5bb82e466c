"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard index.

A text is a distribution over its shingles, each weighted by its frequency. The probability that two
signatures collide in a register equals the probability Jaccard index of those distributions
(Moulton and Jiang, 2018). If no shingle repeats, this is the ordinary Jaccard index.
"""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from campustally.llm.arrays import (
    GOLDEN_RATIO,
    gram_hashes,
    mix,
    segment_ids,
    find_runs,
)
from campustally.llm.texts import TextBatch

_REGISTER_BITS = 24
_TEXTS_PER_BATCH = 256


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, sorted by text index and hash."""

    text: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def of_texts(self, start: int, end: int) -> "Shingles":
        span = slice(*np.searchsorted(self.text, [start, end]))
        return Shingles(self.text[span] - start, self.hashes[span], self.weights[span])


def compute_weighted_shingles(batch: TextBatch, shingle_words: int) -> Shingles:
    """Hash and count word n-grams. A text shorter than a shingle, even if empty, counts as one."""
    ngram_hashes = gram_hashes(batch.word_hashes, shingle_words)
    hashes_by_text = []
    for text, start, word_count in zip(
        batch.texts, batch.first_words, batch.word_counts
    ):
        if word_count < shingle_words:
            digest = blake2b(b" ".join(text.split()), digest_size=8).digest()
            hashes_by_text.append(np.frombuffer(digest, "<u8"))
        else:
            hashes_by_text.append(
                np.sort(ngram_hashes[start : start + word_count - shingle_words + 1])
            )
    text_ids = segment_ids(np.array([len(x) for x in hashes_by_text]))
    hashes = np.concatenate(hashes_by_text)
    run_starts, weights = find_runs(text_ids, hashes)
    return Shingles(text_ids[run_starts], hashes[run_starts], weights)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature per text, holding the hash of each register's earliest shingle."""
    batch_starts = range(0, shingles.text[-1] + 1, _TEXTS_PER_BATCH)
    batches = (
        shingles.of_texts(start, start + _TEXTS_PER_BATCH) for start in batch_starts
    )
    return np.vstack([_run_probminhash(batch, num_registers) for batch in batches])


def _run_probminhash(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Run ProbMinHash with interleaved elements (Ertl, "ProbMinHash", 2020).

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival goes to a random
    register. A shingle stops once its arrival time exceeds all of its text's register minima, as it
    can no longer update any. In a long text most stop after one draw, instead of one per register.
    """
    text_ids, hashes, weights = shingles
    min_times = np.full((text_ids[-1] + 1, num_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws, num_draws := max(2 * num_draws, 1), dtype=np.uint64
        )
        random_bits = mix(hashes + draw_indices[:, None] * GOLDEN_RATIO)
        uniform = ((random_bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        times = last_times + np.cumsum(-np.log(uniform), axis=0) / weights
        register_bits = random_bits.view(np.int64) & (1 << _REGISTER_BITS) - 1
        flat_indices = text_ids * num_registers + (
            register_bits * num_registers >> _REGISTER_BITS
        )
        np.minimum.at(min_times.ravel(), flat_indices.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times.ravel()[flat_indices] == times)
        signatures.ravel()[flat_indices.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
        text_ids = text_ids[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = times[-1, active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row per signature, with a hash for each LSH band of its registers."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for register in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix(keys + register)
    return keys.view(np.int64)


def probability_jaccard(a: Shingles, b: Shingles) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(a_j / a_i, b_j / b_i)``.

    When sorted by ``a_j / b_j``, the maximum is b's term before ``i`` and a's from ``i`` onwards.
    """
    b_indices = np.searchsorted(b.hashes, a.hashes) % len(b.hashes)
    is_shared = b.hashes[b_indices] == a.hashes
    x = a.weights[is_shared]
    y = b.weights[b_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    a_sums = a.weights.sum() - (np.cumsum(x) - x)
    b_sums = b.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (a_sums / x + b_sums / y)).sum())
