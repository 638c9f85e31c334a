"""Arrow and NumPy helpers for task code: bounded chunks, ragged arrays and packed shuffles."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

CHUNK_BYTES = 2 * 2**20
PACKED_SCHEMA = "bucket int, payload binary"

_ENTRIES_PER_BUCKET = 1_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to ``CHUNK_BYTES`` plus one row.

    The default batch of 10,000 rows can be tens of megabytes for long texts. The JVM and the
    worker each hold several copies, outside the heap that Spark manages.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``limit`` bytes of ``column`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_boundaries((np.cumsum(sizes) - sizes) // limit)):
            yield batch.slice(start, end - start)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to ragged array offsets."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return list_indices, np.arange(len(list_indices)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def ragged_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers, returning 0 for empty lists. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search an ascending array. Return a mask of the queries found and their indices in it."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_values, queries)
    found = sorted_values.take(indices, mode="clip") == queries
    return found, indices[found]


def bucket_count(spark: SparkSession, num_entries: int) -> int:
    """Return a bucket count high enough to fit each bucket in task memory and use every core."""
    return max(
        math.ceil(num_entries / _ENTRIES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )


def pack_buckets(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries of 64-bit columns into one ``PACKED_SCHEMA`` row per bucket.

    With one row per n-gram, Spark's row overhead would be several times the entry size. Payloads
    are stored in byte-plane order so that shuffle compression removes the high bytes ids share.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    entries = np.stack(
        [column.view(np.int64)[order] for column in columns], axis=1
    ).view(np.uint8)
    offsets = run_boundaries(buckets)
    payloads = [entries[start:end].T.tobytes() for start, end in pairwise(offsets)]
    return pa.record_batch(
        [buckets[offsets[:-1]].astype(np.int32), pa.array(payloads, pa.binary())],
        ["bucket", "payload"],
    )


def unpack_buckets(packed_table: pa.Table, width: int) -> np.ndarray:
    """Unpack the payloads in ``packed_table`` into ``width`` columns of signed integers."""
    planes = (
        np.frombuffer(payload, np.uint8)
        for payload in packed_table["payload"].to_pylist()
    )
    parts = [
        np.zeros((8 * width, 0), np.uint8),
        *(part.reshape(8 * width, -1) for part in planes),
    ]
    entries = np.concatenate(parts, axis=1).T.copy().view(np.int64)
    return entries.T.copy()


def group_by_bucket(
    df: DataFrame, num_buckets: int, column: str = "bucket"
) -> GroupedData:
    """Group by an integer bucket id less than ``num_buckets``.

    Buckets are assigned to partitions round-robin rather than by hash.
    """
    num_partitions = min(
        num_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, column).groupBy(column)
