"""Represent documents as sets of word shingles, globally ordered by descending frequency.

Shingles are 64-bit hashes. They are packed and shuffled once to compute document frequencies.
A shingle unique to one document cannot be in any intersection, so only shared shingles are
shuffled back to their documents.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod

from latebird.llm.batches import (
    PACKED_SCHEMA,
    bucket_count,
    group_by_bucket,
    find_sorted,
    counts_to_offsets,
    pack_buckets,
    ragged_sum,
    run_boundaries,
    text_chunks,
    unpack_buckets,
)
from latebird.llm.tables import checkpoint_and_free_shuffles
from latebird.llm.words import (
    hash_ngrams,
    hash_sequences,
    hash_words,
    mix64,
    split_words,
)

DIGEST_COLUMNS = ("digest", "second_digest")

# The most frequent shingles are counted up front and salted by document to avoid bucket skew.
_MAX_SALTED_KEYS = 100_000
_MIN_CHUNK_COUNT_TO_SALT = 8
_PRIME = 1_000_003


def build_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return three DataFrames that describe the shingle sets of ``texts``.

    - documents: ``doc_id``, the ``size`` of its set and a 128-bit digest in ``DIGEST_COLUMNS``;
    - distinct sets: ``DIGEST_COLUMNS``, ``size``, ``copies`` and ``node``, the smallest doc_id
      with that set;
    - paths: ``node``, ``size``, ``copies`` and ``path``, the ranks of the shingles shared with
      other documents. Only includes sets whose shared fraction is at least ``threshold``.
    """
    profile = checkpoint_and_free_shuffles(
        texts.mapInArrow(
            partial(_profile_shingles, width=width),
            "doc_id long, size long, digest long, second_digest long",
        )
    )
    documents = profile.filter(col("doc_id").isNotNull())
    sets = checkpoint_and_free_shuffles(
        documents.filter("size > 0")
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    salted_keys, salted_counts = _most_frequent_shingles(
        profile.filter(col("doc_id").isNull())
    )
    num_buckets = bucket_count(
        texts.sparkSession, documents.agg(F.sum("size")).first()[0] or 0
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, sizes = _distinct_shingles(chunk["text"], width)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
            bucket_keys = np.where(
                find_sorted(salted_keys, shingles)[0], doc_ids % _PRIME, shingles
            )
            yield pack_buckets(bucket_keys % num_buckets, shingles, doc_ids)

    def rank_shingles(rows: pa.Table) -> pa.Table:
        shingles, doc_ids = unpack_buckets(rows, 2)
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        shingle_ids = (rows["bucket"][0].as_py() + 1 << 32) + np.cumsum(counts > 1)
        is_salted, salted_indices = find_sorted(salted_keys, distinct)
        counts[is_salted], shingle_ids[is_salted] = (
            salted_counts[salted_indices],
            salted_indices,
        )
        rarity = 127 - np.minimum(3 * np.log2(counts), 127).astype(np.int64)
        is_shared = (counts > 1)[inverse]
        ranks = (rarity << 56 | shingle_ids)[inverse[is_shared]]
        doc_ids = doc_ids[is_shared]
        return pa.Table.from_batches(
            [pack_buckets(doc_ids % _PRIME % num_buckets, ranks, doc_ids)]
        )

    ranked = group_by_bucket(
        texts.mapInArrow(emit_postings, PACKED_SCHEMA), num_buckets
    ).applyInArrow(rank_shingles, PACKED_SCHEMA)
    bucketed_sets = sets.withColumn(
        "bucket", (pmod("node", lit(_PRIME)) % num_buckets).cast("int")
    )
    paths = (
        group_by_bucket(ranked, num_buckets)
        .cogroup(group_by_bucket(bucketed_sets.drop(*DIGEST_COLUMNS), num_buckets))
        .applyInArrow(
            lambda rank_rows, set_rows: _build_paths(rank_rows, set_rows, threshold),
            "node long, size long, copies long, path array<long>",
        )
    )
    return documents, sets, checkpoint_and_free_shuffles(paths)


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets and their sizes. A short text is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    lengths = np.diff(words.offsets)
    shingles, doc_indices, _ = hash_ngrams(hashes, words.offsets, width)
    is_short = (lengths > 0) & (lengths < width)
    short_indices = np.flatnonzero(is_short)
    short_hashes = hash_sequences(
        hashes[np.repeat(is_short, lengths)], lengths[short_indices]
    )
    insert_at = np.searchsorted(doc_indices, short_indices)
    shingles = np.insert(shingles, insert_at, short_hashes).view(np.int64)
    doc_indices = np.insert(doc_indices, insert_at, short_indices)

    boundaries = run_boundaries(doc_indices)
    for start, end in pairwise(boundaries):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[boundaries[:-1]] = True
    return shingles[is_new], np.bincount(doc_indices[is_new], minlength=len(texts))


def _profile_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document, plus a row with a null doc_id per frequent shingle in a chunk."""
    column_names = ["doc_id", "size", *DIGEST_COLUMNS]
    for chunk in text_chunks(batches):
        shingles, sizes = _distinct_shingles(chunk["text"], width)
        hashes = shingles.view(np.uint64)
        digests = (
            ragged_sum(x, counts_to_offsets(sizes)).view(np.int64)
            for x in (hashes, mix64(hashes))
        )
        yield pa.record_batch([chunk["doc_id"], sizes, *digests], column_names)

        distinct, counts = np.unique(shingles, return_counts=True)
        frequent = np.flatnonzero(counts >= _MIN_CHUNK_COUNT_TO_SALT)
        nulls = pa.nulls(len(frequent), pa.int64())
        yield pa.record_batch(
            [nulls, counts[frequent], distinct[frequent], nulls], column_names
        )


def _most_frequent_shingles(chunk_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    totals = chunk_counts.groupBy("digest").agg(F.sum("size").alias("total"))
    top = (
        totals.orderBy(desc("total"), "digest")
        .limit(_MAX_SALTED_KEYS)
        .toArrow()
        .sort_by("digest")
    )
    return top["digest"].to_numpy(), top["total"].to_numpy()


def _build_paths(ranked: pa.Table, sets: pa.Table, threshold: Fraction) -> pa.Table:
    sets = sets.select(["node", "size", "copies"]).sort_by("node")
    ranks, doc_ids = unpack_buckets(ranked, 2)
    is_node, set_indices = find_sorted(sets["node"].to_numpy(), doc_ids)
    shared_counts = np.bincount(set_indices, minlength=len(sets))
    is_candidate = (
        shared_counts * threshold.denominator
        >= sets["size"].to_numpy() * threshold.numerator
    )
    ranks = ranks[is_node][is_candidate[set_indices]]
    set_indices = set_indices[is_candidate[set_indices]]
    paths = pa.ListArray.from_arrays(
        counts_to_offsets(shared_counts[is_candidate]),
        ranks[np.lexsort((ranks, set_indices))],
    )
    return sets.filter(is_candidate).append_column("path", paths)
