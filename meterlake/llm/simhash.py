"""SimHash near-duplicate detection using exact, tiled Hamming distance comparisons.

The difference in population count between two fingerprints is a lower bound on their Hamming
distance. The bound also holds for each part of the 64 bits, and is additive across parts.
Fingerprints are therefore tiled by their per-part counts (their grid *cell*), and only tiles whose
counts differ by at most the radius are joined. Using more parts prunes more tile pairs but
replicates each tile to more neighbours; the matches found do not depend on the number of parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterlake.llm.batches import make_text_udf, iter_word_blocks
from meterlake.llm.columns import document_key, unique_column_name
from meterlake.llm.components import connected_components
from meterlake.operators.matching import broadcast_if_small
from meterlake.sources.scratch import written

BITS = 64
HASH_SEED = 42
TILE_SIZE = 1024

_MAX_PARTS = 16
# Shuffling a fingerprint to another tile costs about as much as this many comparisons.
_SHUFFLE_COST = 1000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words is hashed with XXH64, and a bit is set if more than half of the hashes set it. Shorter
    text is treated as a single shingle; null text or text without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return make_text_udf(partial(_simhash, shingle_words=shingle_words), "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. It is null only if all ids in the component are null.
    Null and empty texts are matched like any other, and duplicate rows are preserved.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    members, assignments, representatives = _group_by_fingerprint(
        docs, radius, shingle_words, id_col, text_col
    )
    return members.join(
        assignments.join(representatives, "component"), "fingerprint"
    ).select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, even with duplicate rows, duplicate ids or null ids.
    """
    *_, representatives = _group_by_fingerprint(
        docs, radius, shingle_words, id_col, text_col
    )
    key_col = unique_column_name(docs, "key")
    # Cast the key to the exact stored type so that deduplication and the join share one shuffle.
    keyed_docs = docs.withColumn(
        key_col,
        document_key(id_col, text_col).cast(dict(representatives.dtypes)["first"]),
    )
    representative_keys = representatives.select(col("first").alias(key_col))
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representative_keys, key_col, "left_semi")
        .drop(key_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    parts: int | None = None,
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting near duplicates among the distinct ``fingerprints``.

    Each task emits one edge per matched fingerprint rather than every matching pair, which gives
    the same connected components as all pairs within ``radius``. ``parts`` and ``tile_size`` only
    affect how the work is partitioned.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"The radius must be between 0 and {BITS}")
    parts = parts or _choose_part_count(fingerprints.count(), radius)
    cell, strides = _encode_grid_cell(col("fingerprint"), parts)
    fingerprint_cells = fingerprints.select("fingerprint", cell.alias("cell"))
    tile_counts = fingerprint_cells.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tile_counts = written(tile_counts, "cells")
    tiles = (
        fingerprint_cells.join(tile_counts, "cell")
        .withColumn("tile", pmod(xxhash64("fingerprint"), "tiles"))
        .repartition("cell", "tile")
        .groupBy("cell", "tile")
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )

    # Pair each tile with itself, later tiles in its cell and all tiles in later neighbouring cells.
    # Including the tile in the join key spreads a skewed cell across many tasks.
    first_tile = when(col("step") == 0, col("tile")).otherwise(0)
    replicated_tiles = (
        tiles.withColumn("step", explode(lit(_neighbor_offsets(strides, radius))))
        .withColumn("cell", col("cell") + col("step"))
        .join(broadcast_if_small(tile_counts, tile_counts.count()), "cell")
        .withColumn("tile", explode(sequence(first_tile, col("tiles") - 1)))
        .select("cell", "tile", col("fingerprints").alias("sent"))
    )
    tile_pairs = replicated_tiles.join(tiles, ["cell", "tile"]).select(
        "sent", "fingerprints"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles = np.zeros(BITS, int), 0
    for _, words in iter_word_blocks(text.lower(), shingle_words - 1):
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "u8")
        bit_counts += (
            np.unpackbits(hashes.view("u1")).reshape(-1, BITS).sum(axis=0, dtype="u4")
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), HASH_SEED)).view("i8"))
    return int(np.packbits(2 * bit_counts > num_shingles).view("i8")[0])


def _group_by_fingerprint(
    docs: DataFrame, radius: int, shingle_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return three mappings: row ``key`` to fingerprint, fingerprint to component, and component to
    representative key (``first``).

    Exact duplicates share a fingerprint, so they are combined before any shuffle and never
    compared.
    """
    members = docs.select(
        document_key(id_col, text_col).alias("key"),
        fingerprint(col(text_col), shingle_words).alias("fingerprint"),
    )
    members = written(members, "fingerprints")
    smallest_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    distinct = written(
        members.groupBy("fingerprint").agg(smallest_key.alias("key")), "distinct"
    )

    components = connected_components(build_fingerprint_edges(distinct, radius))
    assignments = distinct.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "key", coalesce("component", "fingerprint").alias("component")
    )
    representatives = assignments.groupBy("component").agg(smallest_key.alias("first"))
    # Materialize so that both sides of a join are shuffled, letting Spark split a skewed component.
    return members, assignments.drop("key"), written(representatives, "firsts")


def _part_bit_ranges(parts: int) -> list[tuple[int, int]]:
    return list(pairwise(BITS * part // parts for part in range(parts + 1)))


def _choose_part_count(num_fingerprints: int, radius: int) -> int:
    """Return the part count with the lowest cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(parts: int) -> float:
        widths = [high - low for low, high in _part_bit_ranges(parts)]
        same_cell_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        num_neighbors = sum(
            math.comb(parts, n) * math.comb(radius, n) * 2**n for n in range(parts + 1)
        )
        return num_neighbors * (num_fingerprints * same_cell_prob + _SHUFFLE_COST)

    return min(range(1, _MAX_PARTS + 1), key=estimate_cost)


def _encode_grid_cell(value: Column, parts: int) -> tuple[Column, list[int]]:
    """Encode per-part population counts as a mixed-radix cell id; return it with the strides."""
    cell, strides = lit(0), [1]
    for low, high in _part_bit_ranges(parts):
        part = shiftrightunsigned(shiftleft(value, BITS - high), BITS - high + low)
        cell += bit_count(part).cast("long") * strides[-1]
        strides.append(strides[-1] * (high - low + 2))
    return cell, strides[:-1]


def _neighbor_offsets(strides: list[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets within L1 distance ``radius``, including zero."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), "i8")]
        for left, right in zip(*batch.columns):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            matches = np.flatnonzero(
                np.bitwise_count((left[:, None] ^ right).view("u8")) <= radius
            )
            if len(matches):
                rows, columns = np.divmod(matches, len(right))
                edges.append(_to_star_edges(np.stack([left[rows], right[columns]])))
        yield pa.record_batch(list(_to_star_edges(np.hstack(edges))), names=["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` (2 by n) to an edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
