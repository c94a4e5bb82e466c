"""Exact top-k inner product search using histogram-based selection instead of sorting scores.

For each block of queries, every task scores its own vectors and builds a histogram of the scores.
The merged histograms identify the bin containing each query's k-th best score, and each subsequent
pass subdivides only that bin until it narrows to a single value. A final pass selects the
candidates that reach this cutoff. Candidate vectors are never shuffled, and no task emits more than
about k rows per query in any pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campustally.llm.arrays import segment_ids, ranges
from campustally.llm.tasks import Columns, map_partitions, store
from campustally.operators.ranking import top_n
from campustally.sources.scratch import new_scratch_folder

SCORE_LIMIT = 2**61

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_BLOCK_COMPONENTS = 4 << 20
_QUERIES_PER_BATCH = 128


def quantize_vectors(
    df: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component quantized to ``floor(scale * x)``.

    Rows whose vector is null or has a null or non-finite component are dropped.
    """
    values = F.col(column).cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return df.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_by_inner_product(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    queries_per_block: int = 4096,
    bins: int = 2048,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a
    null id, vector or component are dropped. A query skips candidates with its own id, and ties are
    broken by the smaller id. Duplicate candidates count separately. Queries are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded, and scores are
    clipped to plus or minus ``SCORE_LIMIT``.

    About ``queries_per_block`` queries are broadcast at a time, fewer if they would exceed 32 MiB.
    """
    if k < 1 or queries_per_block < 1 or bins < 2:
        raise ValueError("k and block_queries must be positive, and bins at least 2")
    spark = candidates_df.sparkSession
    unique_queries_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    output_dir = new_scratch_folder(spark, "neighbours")
    output_dir.create()
    output_dir.remove_at_exit()
    with store(unique_queries_df, "queries") as queries, store(
        _filter_valid_vectors(candidates_df), "vectors"
    ) as candidates:
        n_queries, max_dim = queries.rows.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        (max_norm,) = candidates.rows.selectExpr(
            "zeroifnull(max(sqrt(aggregate(vector, 0d, (total, x) -> total + pow(x, 2)))))"
        ).first()
        block_size = max(min(queries_per_block, _BLOCK_COMPONENTS // (max_dim or 1)), 1)
        n_blocks = math.ceil(n_queries / block_size)
        for block_idx in range(n_blocks):
            block_df = queries.rows.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_idx
            )
            search = _Search.start(block_df.toArrow(), k, max_norm)
            _search_block(
                search, candidates.rows, k, bins, f"{output_dir.path}/{block_idx}"
            )
    return (
        spark.read.schema(_RESULT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir.path)
    )


@dataclass
class _Search:
    """Search state. Each query's k-th best score has rank ``wanted`` within ``[low, high]``."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray

    @classmethod
    def start(cls, queries: pa.Table, k: int, max_candidate_norm: float) -> "_Search":
        vectors = _to_matrix(queries["vector"].combine_chunks())
        max_abs_score = (
            np.linalg.norm(vectors, axis=1) * max_candidate_norm * (1 + 1e-9) + 1
        )
        bound = np.minimum(max_abs_score, SCORE_LIMIT).astype(np.int64)
        return cls(
            queries["vec_id"].to_numpy(), vectors, -bound, bound, np.full(len(bound), k)
        )

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of queries with their scores. Self-matches score below any search range."""
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["vector"], self.vectors.shape[1])
        for offset in range(0, len(self.ids), _QUERIES_PER_BATCH):
            part = slice(offset, offset + _QUERIES_PER_BATCH)
            scores = _compute_inner_products(self.vectors[part], vectors)
            scores[self.ids[part, None] == ids] = -SCORE_LIMIT - 1
            yield part, scores


def _search_block(
    search: _Search, candidates_df: DataFrame, k: int, bins: int, path: str
) -> None:
    sc = candidates_df.sparkSession.sparkContext
    while (search.low < search.high).any():
        search_bc = sc.broadcast(search)
        schema = "query long, low long, high long, n long, wanted long"
        counts_df = map_partitions(
            candidates_df, partial(_count_bins, search_bc, bins), schema
        )
        cutoff_bins = _find_cutoff_bins(counts_df).toArrow()
        search_bc.destroy()
        # A query with fewer than k candidates has no cutoff bin and keeps all scores from `low` up.
        search.high = search.low.copy()
        for name in ("low", "high", "wanted"):
            getattr(search, name)[cutoff_bins["query"].to_numpy()] = cutoff_bins[
                name
            ].to_numpy()
    search_bc = sc.broadcast(search)
    schema = "query_id long, vec_id long, score long"
    selected_df = map_partitions(
        candidates_df, partial(_select_top_candidates, search_bc), schema
    )
    top_n(selected_df, ["query_id"], [F.desc("score"), "vec_id"], k).write.parquet(path)
    search_bc.destroy()


def _find_cutoff_bins(counts_df: DataFrame) -> DataFrame:
    """Return the bin containing each query's ``wanted``-th score and its rank within that bin."""
    histogram_df = counts_df.groupBy("query", "low", "high", "wanted").agg(
        F.sum("n").alias("n")
    )
    n_above = F.sum("n").over(
        Window.partitionBy("query").orderBy(F.desc("low"))
    ) - F.col("n")
    return histogram_df.withColumn("wanted", F.col("wanted") - n_above).filter(
        "wanted BETWEEN 1 AND n"
    )


def _count_bins(
    shared: Broadcast, bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    search: _Search = shared.value
    bin_width = (search.high - search.low) // bins + 1
    counts = np.zeros((len(search.ids), bins), np.int32)
    for batch in batches:
        for part, scores in search.scores(batch):
            low, high = search.low[part], search.high[part]
            in_range = (scores >= low[:, None]) & (scores <= high[:, None])
            query_idx = segment_ids(in_range.sum(axis=1))
            flat_idx = (
                query_idx * bins
                + (scores[in_range] - low[query_idx]) // bin_width[part][query_idx]
            )
            counts[part] += np.bincount(flat_idx, minlength=len(low) * bins).reshape(
                -1, bins
            )
    # Prune bins below this task's local cutoff, since they are also below the global cutoff.
    n_above = np.cumsum(counts[:, ::-1], axis=1, dtype=np.int32)[:, ::-1] - counts
    query_idx, bin_idx = np.nonzero((counts > 0) & (n_above < search.wanted[:, None]))
    low = search.low[query_idx] + bin_idx * bin_width[query_idx]
    high = np.minimum(low + bin_width[query_idx] - 1, search.high[query_idx])
    yield query_idx, low, high, counts[query_idx, bin_idx], search.wanted[query_idx]


def _select_top_candidates(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield candidates above the k-th best score, plus each batch's ties with the smallest ids."""
    search: _Search = shared.value
    for batch in batches:
        batch = batch.sort_by("vec_id")
        for part, scores in search.scores(batch):
            ties = scores == search.low[part, None]
            ties &= np.cumsum(ties, axis=1) <= search.wanted[part, None]
            query_idx, row_idx = np.nonzero(ties | (scores > search.low[part, None]))
            yield search.ids[part][query_idx], batch["vec_id"].take(row_idx), scores[
                query_idx, row_idx
            ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))


def _to_matrix(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    dim = int(lengths.max(initial=0)) if dim is None else dim
    matrix = np.zeros((len(lengths), dim), np.int64)
    col_idx = ranges(0, lengths)
    in_bounds = col_idx < dim
    matrix[segment_ids(lengths)[in_bounds], col_idx[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return matrix


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats for speed and Python ints for huge components."""
    float_queries = queries.astype(float)
    float_candidates = candidates.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    candidate_norms = np.linalg.norm(float_candidates, axis=1)
    scores = np.clip(
        float_queries @ float_candidates.T, -SCORE_LIMIT, SCORE_LIMIT
    ).astype(np.int64)
    for query_idx in np.flatnonzero(query_norms * candidate_norms.max() >= 2**52):
        needs_exact = query_norms[query_idx] * candidate_norms >= 2**52
        exact_scores = candidates[needs_exact].astype(object) @ queries[
            query_idx
        ].astype(object)
        scores[query_idx, needs_exact] = np.clip(
            exact_scores, -SCORE_LIMIT, SCORE_LIMIT
        )
    return scores
