"""Pack tokenised documents into training sequences with a grouping genetic algorithm.

Documents are split only if they exceed the sequence length. Pieces shorter than a full sequence are
hash-partitioned into pools of bounded size. Each pool is packed using an island model: islands
evolve in separate tasks, and their best packings migrate along a ring between epochs. Islands
receive only the piece lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from latebird.llm.batches import ragged_range, text_chunks
from latebird.llm.genetic_packing import evolve, initialize_population, fitness_key
from latebird.llm.tables import document_texts, checkpoint_and_free_shuffles
from latebird.llm.token_ids import ByteLevelEncoder

_INDIVIDUAL_SCHEMA = "pool long, island int, sizes array<int>, packing array<int>, bins int, merit double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. A pool's packing is never worse than best-fit decreasing."""

    pool_pieces: int = 16_000
    islands: int = 3
    epochs: int = 2
    population: int = 4
    births_per_epoch: int = 40
    seed: int = 0


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split it if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece can be
    shorter than ``capacity``. A null or empty text encodes to just ``end_id``. Document ids are
    handled as in ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty
    result. Only the driver reads ``tokenizer_file``.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches):
            encoder = encoder or ByteLevelEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            doc_lengths = np.diff(offsets)
            doc_indices, piece_indices = ragged_range(-(-doc_lengths // capacity))
            starts = np.maximum(
                piece_indices * capacity - (-doc_lengths % capacity)[doc_indices], 0
            )
            boundaries = np.append(offsets[doc_indices] + starts, len(ids))
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": np.diff(boundaries),
                "ids": [
                    ids[start:end].tobytes() for start, end in pairwise(boundaries)
                ],
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return document_texts(docs).mapInArrow(encode_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns.

    The input has one ``length`` per (``doc_id``, ``piece``). Each sequence holds at most
    ``capacity`` tokens, contiguous from offset 0, and has an arbitrary id. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``. The sequences are deterministic
    for a given input, including across retries.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = checkpoint_and_free_shuffles(
        pieces.select(struct("*").alias("row"), col("length").cast("int"))
    )
    length = col("length")
    n_total, n_valid, n_partial = rows.agg(
        count("*"), count_if(length.between(1, capacity)), count_if(length < capacity)
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length from 1 to {capacity}"
        )

    n_pools = max(math.ceil(n_partial / config.pool_pieces), 1)
    pool = pmod(xxhash64("row.doc_id", "row.piece"), lit(n_pools))
    pooled = rows.filter(length < capacity).withColumn("pool", pool)
    bin_assignments = _find_best_packings(pooled, n_pools, capacity, config).select(
        "pool", posexplode("packing").alias("item", "bin")
    )
    pool_window = Window.partitionBy("pool").orderBy(
        length.desc(), "row.doc_id", "row.piece"
    )
    sequence_window = Window.partitionBy("pool", "bin").orderBy("item")
    partial_pieces = (
        pooled.withColumn("item", row_number().over(pool_window) - 1)
        .join(bin_assignments.hint("merge"), ["pool", "item"])
        .select(
            "row",
            (2 * (col("bin").cast("long") * n_pools + col("pool"))).alias(
                "sequence_id"
            ),
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )
    # Checkpointed rows keep their order, so a retried task assigns the same ids.
    full_sequence_id = 2 * monotonically_increasing_id() + 1
    full_pieces = rows.filter(length == capacity).select(
        "row", full_sequence_id, lit(0)
    )
    return partial_pieces.union(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` and collect ``doc_ids`` and ``lengths`` per sequence, in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _find_best_packings(
    pooled: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` found across the islands of each ``pool``."""
    individuals = (
        pooled.groupBy("pool")
        .agg(sort_array(collect_list("length"), asc=False).alias("sizes"))
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
    )
    shuffle_partitions = int(
        pooled.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for epoch in range(config.epochs):
        individuals = (
            individuals.repartition(
                min(n_pools * config.islands, shuffle_partitions), "pool", "island"
            )
            .groupBy("pool", "island")
            .applyInArrow(
                _make_island_evolver(epoch, capacity, config), _INDIVIDUAL_SCHEMA
            )
        )
    best = F.min(struct("bins", "merit", "packing"))
    return individuals.groupBy("pool").agg(best["packing"].alias("packing"))


def _make_island_evolver(epoch: int, capacity: int, config: EvolutionConfig):
    """Return a function that evolves one island and copies its best packing to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        pool = table["pool"][0].as_py()
        island = table["island"][0].as_py()
        sizes = table["sizes"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool, island, epoch])
        if epoch:
            previous_packings = (
                packing.values.to_numpy().astype(np.int64)
                for packing in table["packing"]
            )
            population = sorted(previous_packings, key=np.ndarray.tobytes)
        else:
            population = initialize_population(sizes, capacity, config.population, rng)
        survivors = evolve(population, sizes, capacity, config.births_per_epoch, rng)
        survivors = survivors[: config.population]
        packings = [*survivors, survivors[0]]
        bin_counts, fitness_scores = zip(
            *(fitness_key(packing, sizes) for packing in packings)
        )
        columns = {
            "pool": [pool] * len(packings),
            "island": pa.array(
                [island] * len(survivors) + [(island + 1) % config.islands], pa.int32()
            ),
            "sizes": [sizes] * len(packings),
            "packing": [packing.astype(np.int32) for packing in packings],
            "bins": pa.array(bin_counts, pa.int32()),
            "merit": list(fitness_scores),
        }
        return pa.table(columns)

    return evolve_island
