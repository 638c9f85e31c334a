"""External k-way merge of sorted runs of text lines, partitioned across tasks by key range.

A run is stored as files of gzip blocks. Spark handles only the block directory: one row per block
with its first and last line. Each pass merges up to ``fan_in`` runs into one. Each merge is split
into key ranges with equal block counts, and a task streams its range through a loser tree, keeping
one block per run in memory.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from latebird.llm.shared_files import SharedFiles
from latebird.llm.tables import checkpoint_and_free_shuffles
from latebird.operators.ordering import running_totals

DIRECTORY_SCHEMA = (
    "run string, file string, offset long, length long, first string, last string"
)
GZIP_WBITS = 31


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge ascending runs with one comparison per tree level; ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)
    if not n_runs:
        return

    def read_next_entry(run_index: int) -> tuple:
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    winners = [None] * n_runs + [
        read_next_entry(run_index) for run_index in range(n_runs)
    ]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_index = winners[1]
    while not is_exhausted:
        yield item
        winner = read_next_entry(run_index)
        node = (run_index + n_runs) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        is_exhausted, item, run_index = winner


def write_run(
    files: SharedFiles, run_id: str, lines: Iterable[str], lines_per_block: int
) -> pa.RecordBatch:
    """Write ascending lines to a file for ``run_id`` and return its ``DIRECTORY_SCHEMA`` rows."""
    content, blocks = bytearray(), []
    for block in batched(lines, lines_per_block):
        compressed = zlib.compress("\n".join([*block, ""]).encode(), 1, GZIP_WBITS)
        byte_range = {"offset": len(content), "length": len(compressed)}
        blocks.append({**byte_range, "first": block[0], "last": block[-1]})
        content += compressed
    file_name = files.write("index", content, ".cdx.gz")
    return pa.RecordBatch.from_pylist(
        [{"run": run_id, "file": file_name, **block} for block in blocks]
    )


def read_block(files: SharedFiles, block: dict) -> list[str]:
    """Read and decompress the lines of the block described by a ``DIRECTORY_SCHEMA`` row."""
    compressed = files.read(block["file"], block["offset"], block["length"])
    return zlib.decompress(compressed, GZIP_WBITS).decode().split("\n")[:-1]


def merge_runs(
    directory: DataFrame,
    uri: str,
    fan_in: int,
    lines_per_block: int,
    blocks_per_task: int,
) -> DataFrame:
    """Merge all runs into one and return its block directory. Lines must be distinct."""
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    n_runs = directory.select("run").distinct().count()
    while n_runs > 1:
        n_runs = math.ceil(n_runs / fan_in)
        grouped = directory.withColumn("merged", pmod(xxhash64("run"), lit(n_runs)))
        ranges = _assign_key_ranges(grouped, blocks_per_task)
        # Directory rows are tiny but expensive to process, so Spark must not coalesce the partitions.
        n_partitions = math.ceil(directory.count() / blocks_per_task) + n_runs
        directory = checkpoint_and_free_shuffles(
            ranges.repartition(n_partitions, "merged", "range")
            .groupBy("merged", "range")
            .applyInArrow(
                lambda blocks: _merge_range(blocks, uri, lines_per_block),
                DIRECTORY_SCHEMA,
            )
        )
    return directory


def _assign_key_ranges(blocks: DataFrame, blocks_per_task: int) -> DataFrame:
    """Return one row per block and key ``range`` that needs it.

    In order of first line, every n-th block ``opens`` a new range. Each range also includes the
    block that opens the next range, whose first line is its exclusive upper bound.
    """
    endpoints = array(
        struct(col("first").alias("line"), lit(1).alias("starts")),
        struct(col("last").alias("line"), lit(0).alias("starts")),
    )
    boundaries = blocks.select("*", inline(endpoints))
    running_counts = running_totals(
        boundaries, ["merged"], ["line", desc("starts")], ["starts"]
    )
    start_range, end_range = (
        floor(col(name) / blocks_per_task) for name in ("number", "reach")
    )
    opened_range = when(col("number") % blocks_per_task == 0, start_range)
    min_range = greatest(coalesce(opened_range - 1, start_range), lit(0))
    range_id = explode(sequence(min_range, end_range))
    return (
        running_counts.groupBy(*blocks.columns)
        .agg(
            (F.min("starts_running") - 1).alias("number"),
            (F.max("starts_running") - 1).alias("reach"),
        )
        .select(*blocks.columns, opened_range.alias("opens"), range_id.alias("range"))
    )


def _merge_range(directory_rows: pa.Table, uri: str, lines_per_block: int) -> pa.Table:
    files = SharedFiles(uri)
    blocks = sorted(directory_rows.to_pylist(), key=itemgetter("run", "first"))
    merged_run_id = blocks[0]["merged"]
    range_id = blocks[0]["range"]
    range_starts = {block["opens"]: block["first"] for block in blocks}
    low = range_starts[range_id]
    high = range_starts.get(range_id + 1)

    def read_lines_in_range(run_blocks: list[dict]) -> Iterator[str]:
        lines = (line for block in run_blocks for line in read_block(files, block))
        return (line for line in lines if low <= line and (high is None or line < high))

    runs = [
        read_lines_in_range(list(run_blocks))
        for _, run_blocks in groupby(blocks, itemgetter("run"))
    ]
    merged_directory = write_run(
        files, str(merged_run_id), loser_tree_merge(runs), lines_per_block
    )
    return pa.Table.from_batches([merged_directory])
