"""NumPy helpers for variable-length segments concatenated in one flat array."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(sizes) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements equal in all ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` of ``data`` as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def gram_hashes(hashes: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """Return the n-gram hash at each position, combining ``size`` hashes spaced ``stride`` apart."""
    count = max(len(hashes) - (size - 1) * stride, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(stride, size * stride, stride):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans. ``starts`` and ``ends`` must be sorted ascending."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
