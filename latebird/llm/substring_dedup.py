"""Deduplicate passages using suffix automata built from reference shards.

Documents are split into overlapping segments. Segments containing the first occurrence of a
repeated passage form the reference, which is sharded with one suffix automaton per shard. Segments
are streamed through the automata, whose matching statistics give the spans to remove.

Matching every segment against every shard would be quadratic, so window fingerprints first prune
the shards for each segment. Fingerprints carry no positions: every span comes from an exact word
match.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from latebird.llm.batches import (
    PACKED_SCHEMA,
    bucket_count,
    group_by_bucket,
    pack_buckets,
    ragged_range,
    run_boundaries,
    text_chunks,
    unpack_buckets,
)
from latebird.llm.suffix_automaton import SuffixAutomaton
from latebird.llm.tables import document_texts, checkpoint_and_free_shuffles
from latebird.llm.words import hash_ngrams, hash_sequences, hash_words, split_words
from latebird.operators.joins import LookupTable

_BYTES_PER_WORD = 6
_MAX_POSTINGS_PER_CHUNK = 16
_SEGMENTS_PER_BLOCK = 2000


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    segment_words: int = 128,
    shard_words: int = 50_000,
) -> DataFrame:
    """Remove every word in a window of ``min_words`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or starting earlier in the same document, always
    based on the original input. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_removed``, ``spans`` (the maximal removed word ranges, zero-based and half-open) and
    ``text`` (the remaining words, joined by single spaces). Words are split on ASCII whitespace and
    compared exactly.

    A null text has no words. Ids are handled by ``deduplicate_by_id``, other columns are ignored,
    and empty input gives empty output. ``segment_words`` and ``shard_words`` bound task memory
    regardless of text length and never affect the result.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    texts = document_texts(docs)
    routes = checkpoint_and_free_shuffles(
        _find_source_segments(texts, min_words, segment_words)
    )
    num_sources = routes.select("source_id", "source_segment").distinct().count()
    num_shards = max(
        math.ceil(num_sources * (segment_words + min_words) / shard_words), 1
    )

    assignments = LookupTable.of_table(
        checkpoint_and_free_shuffles(_assign_segments(routes, num_shards)), ["doc_id"]
    )
    passages = assignments.attach(texts, "inner").mapInArrow(
        partial(_extract_segments, width=min_words, stride=segment_words),
        "shard int, blocks int, block int, doc_id long, start long, words binary",
    )
    # Compress passages into blocks. A null block number marks the shard's reference block.
    blocks = checkpoint_and_free_shuffles(
        passages.groupBy("shard", "blocks", "block").applyInArrow(
            _serialize_block, "shard int, blocks int, block int, passages binary"
        )
    )
    automata = checkpoint_and_free_shuffles(
        blocks.filter("block IS NULL").mapInArrow(
            _build_automata, "shard int, blocks int, automaton binary"
        )
    )
    matches = _with_automata(
        blocks.filter("block IS NOT NULL").drop("blocks"), automata
    ).mapInArrow(
        partial(_find_repeated_spans, width=min_words),
        "doc_id long, start long, end long",
    )
    spans = matches.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return (
        LookupTable.of_table(checkpoint_and_free_shuffles(spans), ["doc_id"])
        .attach(texts)
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_words long, n_removed long,"
            " spans array<struct<start: long, end: long>>, text string",
        )
    )


def _find_source_segments(texts: DataFrame, width: int, stride: int) -> DataFrame:
    """Map each segment to earlier segments that together contain all its repeated windows."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = bucket_count(texts.sparkSession, total_bytes // _BYTES_PER_WORD)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"])
            fingerprints, doc_indices, starts = hash_ngrams(
                hash_words(words), words.offsets, width
            )
            entries = _cap_hot_fingerprints(
                fingerprints, chunk["doc_id"].to_numpy()[doc_indices], starts // stride
            )
            yield pack_buckets(entries[0] % np.uint64(num_buckets), *entries)

    # Sorting also makes chunk boundaries deterministic across task retries.
    postings = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_postings, PACKED_SCHEMA
    )
    schema = "doc_id long, segment long, source_id long, source_segment long"
    return (
        group_by_bucket(postings, num_buckets)
        .applyInArrow(_route_to_first_occurrences, schema)
        .distinct()
    )


def _cap_hot_fingerprints(
    fingerprints: np.ndarray, doc_ids: np.ndarray, segments: np.ndarray
) -> list[np.ndarray]:
    """Limit the postings per fingerprint in a chunk to avoid bucket skew.

    Any earlier occurrence is a valid source, so excess postings are routed to the first occurrence
    in the chunk by emitting both segments under a synthetic fingerprint for that pair.
    """
    ordered = np.sort(fingerprints)
    hot_keys = ordered[_MAX_POSTINGS_PER_CHUNK:][
        ordered[_MAX_POSTINGS_PER_CHUNK:] == ordered[:-_MAX_POSTINGS_PER_CHUNK]
    ]
    maybe_hot = np.zeros(2**20, bool)
    maybe_hot[hot_keys >> np.uint64(44)] = True
    candidates = np.flatnonzero(maybe_hot[fingerprints >> np.uint64(44)])
    candidates = candidates[np.argsort(fingerprints[candidates], kind="stable")]
    _, ranks = ragged_range(np.diff(run_boundaries(fingerprints[candidates])))
    over_limit = np.flatnonzero(ranks >= _MAX_POSTINGS_PER_CHUNK)
    excess_indices = candidates[over_limit]
    source_indices = candidates[over_limit - ranks[over_limit]]

    pairs = _distinct_routes(doc_ids, segments, excess_indices, source_indices)
    pairs = np.stack([column.to_numpy() for column in pairs.columns], axis=1)
    pair_fingerprints = hash_sequences(
        pairs.ravel().view(np.uint64), np.full(len(pairs), 4)
    )
    synthetic = (
        np.repeat(pair_fingerprints, 2),
        pairs[:, 0::2].ravel(),
        pairs[:, 1::2].ravel(),
    )
    retained = (
        np.delete(column, excess_indices)
        for column in (fingerprints, doc_ids, segments)
    )
    return [np.concatenate(parts) for parts in zip(retained, synthetic)]


def _route_to_first_occurrences(rows: pa.Table) -> pa.Table:
    fingerprints, doc_ids, segments = unpack_buckets(rows, 3)
    order = np.argsort(fingerprints)
    counts = np.diff(run_boundaries(fingerprints[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    groups, ranks = ragged_range(counts[counts > 1])
    repeated = repeated[np.lexsort((segments[repeated], doc_ids[repeated], groups))]
    duplicates = np.flatnonzero(ranks)
    return _distinct_routes(
        doc_ids,
        segments,
        repeated[duplicates],
        repeated[duplicates - ranks[duplicates]],
    )


def _distinct_routes(
    doc_ids: np.ndarray,
    segments: np.ndarray,
    duplicate_indices: np.ndarray,
    source_indices: np.ndarray,
) -> pa.Table:
    routes = pa.table(
        [
            doc_ids[duplicate_indices],
            segments[duplicate_indices],
            doc_ids[source_indices],
            segments[source_indices],
        ],
        ["doc_id", "segment", "source_id", "source_segment"],
    )
    return routes.group_by(routes.column_names, use_threads=False).aggregate([])


def _assign_segments(routes: DataFrame, num_shards: int) -> DataFrame:
    """Assign segments to shard references or streamed blocks, listed per document in ``uses``."""
    shard = pmod(
        xxhash64("source_id", floor(col("source_segment") / 8)), lit(num_shards)
    )
    routes = routes.withColumn("shard", shard.cast("int"))
    probes = routes.select(
        "doc_id", "segment", "shard", lit(True).alias("streamed")
    ).distinct()
    sources = routes.select(
        "source_id", "source_segment", "shard", lit(False)
    ).distinct()
    block_counts = probes.groupBy("shard").agg(
        ceil(count("*") / _SEGMENTS_PER_BLOCK).alias("blocks")
    )
    block = when(col("streamed"), pmod(xxhash64("doc_id", "segment"), "blocks"))
    return (
        probes.union(sources)
        .join(checkpoint_and_free_shuffles(block_counts), "shard")
        .groupBy("doc_id")
        .agg(collect_list(array("segment", "shard", "blocks", block)).alias("uses"))
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int, stride: int
) -> Iterator[pa.RecordBatch]:
    fields = dict.fromkeys(["shard", "blocks", "block"], pa.int32())
    fields |= {"doc_id": pa.int64(), "start": pa.int64(), "words": pa.binary()}
    for chunk in text_chunks(batches):
        rows = []
        for row in chunk.to_pylist():
            words = row["text"].encode().split()
            for segment, *block_key in row["uses"]:
                start = segment * stride
                passage = b" ".join(words[start : start + stride + width - 1])
                rows.append((*block_key, row["doc_id"], start, passage))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _serialize_block(rows: pa.Table) -> pa.Table:
    passages = rows.select(["doc_id", "start", "words"])
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, passages.schema, options=options) as writer:
        writer.write_table(passages)
    block_key = rows.select(["shard", "blocks", "block"]).slice(0, 1)
    return block_key.append_column("passages", pa.array([sink.getvalue().to_pybytes()]))


def _deserialize_block(
    block: pa.BinaryScalar,
) -> Iterator[tuple[tuple[int, int], list[bytes]]]:
    columns = pa.ipc.open_stream(block.as_py()).read_all().to_pydict()
    for doc_id, start, words in zip(*columns.values()):
        yield (doc_id, start), words.split()


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, "passages", limit=2**20):
        automata = [
            SuffixAutomaton.of(_deserialize_block(block)).to_bytes()
            for block in chunk["passages"]
        ]
        yield chunk.select(["shard", "blocks"]).append_column(
            "automaton", pa.array(automata)
        )


def _with_automata(blocks: DataFrame, automata: DataFrame) -> DataFrame:
    """Join blocks to automata, by broadcast if their measured size allows, else by sort-merge."""
    if LookupTable.of_table(automata, ["shard"]).fits_broadcast:
        return blocks.join(broadcast(automata), "shard")
    replicated = automata.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return blocks.join(replicated.hint("merge"), ["shard", "block"])


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, serialized in zip(batch["passages"], batch["automaton"]):
            automaton = SuffixAutomaton.from_bytes(serialized.as_py())
            spans = [
                (position[0], *span)
                for position, words in _deserialize_block(block)
                for span in automaton.repeats(position, words, width)
            ]
            columns = np.array(spans, np.int64).reshape(-1, 3).T
            yield pa.record_batch(list(columns), ["doc_id", "start", "end"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = dict.fromkeys(["doc_id", "n_words", "n_removed"], pa.int64())
    fields["spans"] = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields["text"] = pa.string()
    for chunk in text_chunks(batches):
        rows = []
        columns = chunk["doc_id"], chunk["text"].cast(pa.binary()), chunk["spans"]
        for doc_id, text, matches in zip(*(column.to_pylist() for column in columns)):
            words = text.split()
            retained = []
            merged_spans = []
            cursor = 0
            for start, end in sorted(
                (span["start"], span["end"]) for span in matches or ()
            ):
                retained += words[cursor:start]
                if merged_spans and start <= cursor:
                    start = merged_spans.pop()[0]
                cursor = max(cursor, end)
                merged_spans.append((start, cursor))
            retained += words[cursor:]
            rows.append(
                (
                    doc_id,
                    len(words),
                    len(words) - len(retained),
                    merged_spans,
                    b" ".join(retained),
                )
            )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
