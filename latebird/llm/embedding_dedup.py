"""Detect near-duplicate vectors with a pivot-permutation index.

Similar vectors have the same nearest reference points (pivots). Each vector gets a signature, the
ordered list of its nearest pivots, and is added to the posting lists of the first few. Vectors in
the same posting list whose signatures overlap enough are then compared by cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from latebird.llm.batches import ragged_range
from latebird.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarise_links,
    with_components,
)
from latebird.llm.tables import deduplicate_by_id, checkpoint_and_free_shuffles
from latebird.operators.joins import LookupTable, salted_join

_DIGEST_COLUMNS = ("digest", "second_digest")
_POSTING_LIST_KEYS = ("label", "dimensions", "key")
_TILE_KEYS = (*_POSTING_LIST_KEYS, "low", "high")
_ROWS_PER_PRODUCT = 512


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index configuration. Every setting except ``block`` affects which links are found."""

    # About √n pivots, capped at this value, are chosen from a sample of twice as many vectors.
    max_pivots: int = 8192
    # Number of nearest pivots in a signature, and how many of them a candidate pair must share.
    described: int = 8
    min_shared: int = 3
    # A vector is indexed under every ``key_length``-combination of its ``posted`` nearest pivots.
    # Above about 10⁸ vectors per label, posted=5 and key_length=2 keep the posting lists short.
    posted: int = 3
    key_length: int = 1
    # Longer posting lists are split into blocks of about this size, with one group per block pair.
    block: int = 1024


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link same-label vectors (``vec_id``, ``embedding``, ``label``) with cosine ≥ ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the vector has
    that id). Every link is verified in double precision. The index may miss a few links near the
    threshold, but never an exact duplicate.

    A vector has no links if its label is null, or if it is null, empty, zero, or contains a null or
    non-finite value. Vectors of different dimensions never link. Ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input gives an empty result. Exact
    duplicates are indexed once, and tasks return counts and spanning trees instead of pairs.
    """
    projected = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    digests = {
        name: when(col("usable"), xxhash64(lit(seed), "label", "embedding"))
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    df = deduplicate_by_id(projected, "vec_id", "embedding", "label")
    df = df.withColumn("usable", _is_valid_vector()).withColumns(digests)
    unique_vectors = checkpoint_and_free_shuffles(
        df.filter("usable")
        .groupBy(*_DIGEST_COLUMNS, "label")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    postings = _build_postings(
        unique_vectors.drop(*_DIGEST_COLUMNS),
        _choose_pivots(unique_vectors, threshold, index),
        index,
    )
    link_summaries = checkpoint_and_free_shuffles(
        _build_tiles(postings, index.block)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _find_tile_links(tile, threshold, index), LINK_SUMMARY_SCHEMA
        )
    )
    components = checkpoint_and_free_shuffles(
        with_components(
            unique_vectors.select(*_DIGEST_COLUMNS, "node", "copies"), link_summaries
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        checkpoint_and_free_shuffles(df.select("vec_id", *_DIGEST_COLUMNS)),
        components,
        _DIGEST_COLUMNS,
        "left",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _normalize_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Return the vectors as L2-normalized rows, zero-padded or wrapped to ``width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    width = width or lengths.max(initial=1)
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    if (lengths != width).any():
        row_indices, positions = ragged_range(lengths)
        values = np.bincount(
            row_indices * width + positions % width, values, len(lengths) * width
        )
    matrix = values.reshape(len(lengths), width)
    # Scaling by a power of two is exact and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _choose_pivots(
    unique_vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample pivots that are separated by more than twice the threshold angle.

    Many pivots inside one near-duplicate cluster would give its members unrelated signatures.
    """
    n_pivots = min(
        math.isqrt(unique_vectors.count()) + index.described, index.max_pivots
    )
    sample = (
        unique_vectors.orderBy(xxhash64("node"), "node")
        .limit(2 * n_pivots)
        .select("embedding")
    )
    points = _normalize_vectors(sample.toArrow()["embedding"])
    max_similarity = math.cos(min(2 * math.acos(threshold), math.pi))
    is_eligible = np.ones(len(points), bool)
    for start in range(0, len(points), _ROWS_PER_PRODUCT):
        similarities = points[start : start + _ROWS_PER_PRODUCT] @ points.T
        for row, row_similarities in enumerate(similarities, start):
            if is_eligible[row]:
                is_eligible[row + 1 :] &= row_similarities[row + 1 :] < max_similarity
    return points[is_eligible][:n_pivots]


def _build_postings(
    unique_vectors: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Return one row per vector and posting list ``key``, with the vector's ``nearest`` pivots."""
    broadcast_pivots = unique_vectors.sparkSession.sparkContext.broadcast(pivots)

    def add_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                chunk = batch.slice(start, _ROWS_PER_PRODUCT)
                pivot_matrix = broadcast_pivots.value
                distances = (
                    -_normalize_vectors(chunk["embedding"], pivot_matrix.shape[1])
                    @ pivot_matrix.T
                )
                k = min(index.described, len(pivot_matrix))
                top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
                order = np.take_along_axis(distances, top_k, 1).argsort(1)
                nearest = np.take_along_axis(top_k, order, 1).astype(np.int32)
                yield chunk.append_column("nearest", pa.array(list(nearest)))

    with_signatures = checkpoint_and_free_shuffles(
        unique_vectors.mapInArrow(
            add_nearest_pivots, f"{unique_vectors.schema.toDDL()}, nearest array<int>"
        )
    )
    posted_ranks = range(max(min(index.posted, index.described, len(pivots)), 1))
    keys = [
        sort_array(array(*(get("nearest", rank) for rank in ranks)))
        for ranks in combinations(
            posted_ranks, min(index.key_length, len(posted_ranks))
        )
    ]
    return with_signatures.select(
        "*", size("embedding").alias("dimensions"), explode(array(*keys)).alias("key")
    )


def _build_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Split long posting lists into blocks and replicate each to its (``low``, ``high``) block pairs."""
    n_blocks = ceil(count("*") / block_size).alias("blocks")
    long_lists = (
        postings.groupBy(*_POSTING_LIST_KEYS).agg(n_blocks).filter("blocks > 1")
    )
    # A plain join would leave the rows partitioned by posting list, with all its tiles in one task.
    return (
        LookupTable.of_aggregate(long_lists, _POSTING_LIST_KEYS)
        .attach(postings)
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _find_tile_links(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Find a tile's links. A pair counts only in the posting list of its smallest shared pivots."""
    blocks = tile["block"].to_numpy()
    key = tile["key"][0].as_py()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows, columns = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), -1)

    def count_shared_pivots(pivots: np.ndarray) -> np.ndarray:
        """Count the pivots shared by each (row, column) pair with an inverted index, ignoring -1."""
        pivot_ids, local_ids = np.unique(pivots, return_inverse=True)
        inverted_index = np.zeros((len(pivot_ids), len(columns)), np.uint8)
        inverted_index[local_ids[columns], np.arange(len(columns))[:, None]] = 1
        inverted_index[pivot_ids < 0] = 0
        return inverted_index[local_ids[rows]].sum(1, np.uint8)

    posted_pivots = nearest[:, : index.posted]
    smaller_pivots = np.where(
        (posted_pivots < key[-1]) & ~np.isin(posted_pivots, key), posted_pivots, -1
    )
    is_candidate = count_shared_pivots(nearest) >= min(
        index.min_shared, nearest.shape[1]
    )
    is_candidate &= count_shared_pivots(smaller_pivots) == 0
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(1)
    column_mask = is_candidate.any(0)
    rows, columns, is_candidate = (
        rows[row_mask],
        columns[column_mask],
        is_candidate[row_mask][:, column_mask],
    )

    points = _normalize_vectors(tile["embedding"])
    left, right = np.nonzero(
        is_candidate & (points[rows] @ points[columns].T >= threshold)
    )
    ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    return pa.Table.from_batches(
        [summarise_links(ids, copies, rows[left], columns[right])]
    )
