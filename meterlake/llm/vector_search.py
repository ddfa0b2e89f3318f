"""Exact top-k inner product search over a vector-approximation file (VA-file).

Each component is quantised to one of a few cells. The cells give lower and upper bounds on a
vector's score, which prunes nearly all vectors. The remaining candidates are scored exactly in
descending order of upper bound, until none can reach the kth best score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from meterlake.sources.scratch import written

# Approximate number of vector components per block. A task holds one index and one query block.
# Each side is shuffled once per block of the other, so similar sizes minimize the shuffle.
INDEX_BLOCK_VALUES = 1 << 20
QUERY_BLOCK_VALUES = 1 << 19

_QUERY_BATCH_SIZE = 64
# Bounds are widened by this fraction of the maximum possible score to cover rounding error.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """An index with ``rows`` of ``id``, ``cells`` (a byte per dimension) and the exact ``vector``.

    ``marks`` holds the cell edges: cell c of dimension d spans ``marks[d, c]`` to
    ``marks[d, c + 1]``.
    """

    rows: DataFrame
    marks: np.ndarray


def is_valid_vector(vector: Column) -> Column:
    """Return whether ``vector`` is non-null and all its components are non-null and finite."""
    all_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def build_index(
    vectors: DataFrame,
    bits: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Quantise every valid vector to ``bits`` per dimension and materialize the index.

    The inner cells evenly divide three standard deviations around each dimension's mean, and the
    outer two extend to its minimum and maximum. Shorter vectors are treated as zero-padded, and
    rows are deduplicated.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits")
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    cell_edges = _compute_cell_edges(valid_df, 1 << bits)

    def quantise(batch: pa.Array) -> pa.Array:
        cells = np.empty((len(batch), len(cell_edges)), "u1")
        for dimension, values in enumerate(_to_matrix(batch, len(cell_edges)).T):
            cells[:, dimension] = np.searchsorted(cell_edges[dimension, 1:-1], values)
        return pa.array(map(bytes, cells), pa.binary())

    quantised_df = valid_df.distinct().withColumn(
        "cells", arrow_udf(quantise, "binary")("vector")
    )
    return VectorIndex(written(quantised_df, "vector-index"), cell_edges)


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: tuple[int, int] = (INDEX_BLOCK_VALUES, QUERY_BLOCK_VALUES),
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank``, the id and ``score``.

    Ties are broken by ascending id, nulls last. Integer vectors give exact scores, which must fit
    in a long; other vectors give doubles. Invalid and duplicate queries are dropped, and distinct
    queries that share an id are ranked separately. Extra columns are ignored. Either side may be
    empty or of any size, since each pair of query and index blocks is searched in its own task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = written(
        _filter_valid_vectors(queries, id_col, vector_col).distinct(), "queries"
    )
    cell_edges = index.marks
    num_index_blocks, num_query_blocks = (
        max(1, math.ceil(df.count() * len(cell_edges) / block_size))
        for df, block_size in zip((index.rows, queries), block_values)
    )
    block_cols = "index_block", "query_block"
    index_df = _replicate_across_blocks(
        index.rows, "index_block", num_index_blocks, "query_block", num_query_blocks
    )
    query_df = _replicate_across_blocks(
        queries, "query_block", num_query_blocks, "index_block", num_index_blocks
    )
    query_df = query_df.withColumn("query_hash", xxhash64("vector"))

    id_types = [dict(df.dtypes)["id"] for df in (queries, index.rows)]
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, index.rows)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    schema = (
        f"query_id {id_types[0]}, query_hash long, id {id_types[1]}, "
        f"score {'long' if is_integral else 'double'}"
    )

    def search(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(index_block, query_block, cell_edges, k, skip_own_id)

    candidates_df = (
        index_df.groupBy(*block_cols)
        .cogroup(query_df.groupBy(*block_cols))
        .applyInArrow(search, schema)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), asc_nulls_last("id")
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", col("id").alias(id_col), "score")


def select_top_k_rows(
    query: np.ndarray,
    vectors: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of the top ``k`` ``vectors``, pruning by score bounds.

    Ties are broken by ascending row index.
    """
    threshold = np.partition(lower_bounds, -k)[-k] if len(lower_bounds) > k else -np.inf
    candidates = np.flatnonzero(upper_bounds >= threshold)
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    rows = candidates[:0]
    scores = np.empty(0, np.result_type(query, vectors.dtype))
    num_scored = 0
    while num_scored < len(candidates) and (
        len(rows) < k or upper_bounds[candidates[num_scored]] >= scores[-1]
    ):
        batch = candidates[num_scored : num_scored + max(k, num_scored // 2)]
        num_scored += len(batch)
        rows = np.concatenate([rows, batch])
        scores = np.concatenate([scores, (vectors[batch] * query).sum(axis=1)])
        top_indices = np.lexsort((rows, -scores))[:k]
        rows = rows[top_indices]
        scores = scores[top_indices]
    return rows, scores


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    return df.filter(is_valid_vector(col("vector")))


def _compute_cell_edges(df: DataFrame, num_cells: int) -> np.ndarray:
    """Compute each dimension's cell edges from all rows. The range includes zero for padding."""
    dimension_stats = (
        df.select(posexplode(col("vector").cast("array<double>")))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"), F.mean("col"), stddev_pop("col"))
        .collect()
    )
    cell_edges = np.zeros((max(1, len(dimension_stats)), num_cells + 1))
    for dimension, low, high, mean, stddev in dimension_stats:
        cell_edges[dimension] = (
            mean + stddev * np.linspace(-3, 3, num_cells + 1)
        ).clip(low, high)
        cell_edges[dimension, [0, -1]] = min(low, 0), max(high, 0)
    return cell_edges


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into one of ``num_blocks`` and replicate it per block of the other side."""
    block_id = pmod(F.hash("id", "vector"), lit(num_blocks))
    other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
    return df.select(
        "*", block_id.alias(block_col), other_block_id.alias(other_block_col)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert ``vectors`` to the rows of a 64-bit matrix, zero-padded or truncated to ``width``."""
    value_type = (
        pa.int64() if pa.types.is_integer(vectors.type.value_type) else pa.float64()
    )
    values = vectors.flatten().cast(value_type).to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix[:, :width]


def _search_block(
    index_block: pa.Table,
    query_block: pa.Table,
    cell_edges: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    index_block = index_block.sort_by("id")
    width = len(cell_edges)
    vectors = _to_matrix(index_block["vector"].combine_chunks(), width)
    queries = _to_matrix(query_block["vector"].combine_chunks(), width)
    cells = np.frombuffer(b"".join(index_block["cells"].to_pylist()), "u1").reshape(
        -1, width
    )
    low, high = (
        edges[np.arange(width), cells]
        for edges in (cell_edges[:, :-1], cell_edges[:, 1:])
    )
    midpoints = (low + high) / 2
    half_widths = (high - low) / 2 + _FLOAT_TOLERANCE * abs(cell_edges).max(axis=1)

    rows_by_id: dict[object, list[int]] = {}
    for row, vector_id in enumerate(
        index_block["id"].to_pylist() if skip_own_id else ()
    ):
        rows_by_id.setdefault(vector_id, []).append(row)
    query_ids = query_block["id"].to_pylist()

    counts = []
    rows = [np.empty(0, int)]
    scores = [np.empty(0, np.result_type(vectors, queries))]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        for query, estimate, error in zip(
            batch, batch @ midpoints.T, abs(batch) @ half_widths.T
        ):
            excluded_rows = rows_by_id.get(query_ids[len(counts)], [])
            top_rows, top_scores = select_top_k_rows(
                query,
                vectors,
                estimate - error,
                estimate + error,
                k + len(excluded_rows),
            )
            result_indices = np.flatnonzero(~np.isin(top_rows, excluded_rows))[:k]
            counts.append(len(result_indices))
            rows.append(top_rows[result_indices])
            scores.append(top_scores[result_indices])

    query_indices = np.repeat(np.arange(len(counts)), np.array(counts, int))
    return pa.table(
        {
            "query_id": query_block["id"].take(query_indices),
            "query_hash": query_block["query_hash"].take(query_indices),
            "id": index_block["id"].take(np.concatenate(rows)),
            "score": np.concatenate(scores),
        }
    )
