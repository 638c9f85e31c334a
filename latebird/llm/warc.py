"""Read and write WARC archives with a globally sorted capture index.

Each task writes WARC files with one gzip member per record, plus a sorted run of index entries for
each file. ``index_merge`` merges the runs by URL key and timestamp, so all captures of a URL are
contiguous in the index. Only files listed in the published manifest belong to the archive.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    octet_length,
    sha2,
    split,
    struct,
    timestamp_add,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from latebird.llm.batches import CHUNK_BYTES, text_chunks, limit_arrow_batch_size
from latebird.llm.index_merge import (
    DIRECTORY_SCHEMA,
    GZIP_WBITS,
    merge_runs,
    read_block,
    write_run,
)
from latebird.llm.shared_files import SharedFiles, folder_uri
from latebird.llm.tables import deduplicate_by_id, checkpoint_and_free_shuffles
from latebird.llm.warc_records import format_record, parse_records, url_key
from latebird.operators.joins import LookupTable
from latebird.operators.ordering import with_row_number
from latebird.sources.store import Store

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings that limit per-task memory. They do not affect record content or order."""

    file_bytes: int = 64 * 2**20
    compression_level: int = 3
    fan_in: int = 256
    block_lines: int = 500
    blocks_per_task: int = 500


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write and index ``pages_df`` (``page_id``, ``url``, ``html``) in a shared ``archive_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as a response record and its duplicates as revisit records. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and a missing capture time defaults to the Unix
    epoch. Page IDs are handled as in ``deduplicate_by_id``, other columns are ignored, and empty
    input produces an empty archive. A rerun overwrites the manifest.
    """
    spark = pages_df.sparkSession
    limit_arrow_batch_size(spark)
    epoch_seconds = (
        unix_seconds(col(time_column).cast("timestamp")) if time_column else lit(0)
    )
    utc_timestamp = timestamp_add(
        "SECOND", zeroifnull(epoch_seconds), lit("1970-01-01").cast("timestamp_ntz")
    )
    prepared_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    prepared_df = deduplicate_by_id(
        prepared_df, "page_id", "payload", "url"
    ).withColumn("digest", sha2("payload", 256))
    originals_df = (
        prepared_df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url", "date")).alias("original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    revisit_target = when(col("original.page_id") != col("page_id"), col("original"))
    records_df = LookupTable.of_aggregate(originals_df, ["digest"]).attach(prepared_df)
    records_df = records_df.withColumn("original", revisit_target).drop("digest")

    uri = folder_uri(spark, archive_dir)
    runs_df = checkpoint_and_free_shuffles(
        records_df.mapInArrow(
            partial(_write_files, uri=uri, layout=layout), DIRECTORY_SCHEMA
        )
    )
    index_df = merge_runs(
        runs_df, uri, layout.fan_in, layout.block_lines, layout.blocks_per_task
    )
    warc_files_df = runs_df.select(col("run").alias("file")).distinct()
    manifest_df = index_df.drop("run").unionByName(
        warc_files_df, allowMissingColumns=True
    )
    Store(spark, archive_dir).write("manifest", manifest_df)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all WARC files in parallel, validating each response against its digest.

    Returns ``page_id``, ``url``, ``date``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (responses only). The size and digest describe the full
    payload, even for revisit records.
    """
    uri = folder_uri(spark, archive_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with SharedFiles(uri).open(name) as file, gzip.open(
                io.BufferedReader(file)
            ) as stream:
                yield from _record_batches(parse_records(stream))

    warc_files_df = (
        Store(spark, archive_dir)
        .read("manifest")
        .filter("first IS NULL")
        .select("file")
    )
    repartitioned_df = warc_files_df.repartition(max(warc_files_df.count(), 1))
    return repartitioned_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def read_captures(
    spark: SparkSession, archive_dir: str, url: str | None = None
) -> DataFrame:
    """Read the capture index, optionally filtered to one ``url`` with unrelated blocks skipped.

    Returns ``url_key``, ``date``, ``page_id``, the record's ``file``, ``offset`` and ``length``,
    and ``position``, which increases monotonically with (url_key, date, page_id).
    """
    uri = folder_uri(spark, archive_dir)
    prefix = "" if url is None else f"{url_key(url)} "
    blocks_df = Store(spark, archive_dir).read("manifest")
    blocks_df = blocks_df.filter(
        (col("last") >= prefix) & (col("first") < f"{prefix}\x7f")
    )

    def read_index_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files = SharedFiles(uri)
        for block in (block for batch in batches for block in batch.to_pylist()):
            lines = read_block(files, block)
            start = block["number"] << 24
            yield pa.record_batch(
                {"position": range(start, start + len(lines)), "line": lines}
            )

    lines_df = with_row_number(blocks_df, [], ["first"], "number").mapInArrow(
        read_index_blocks, "position long, line string"
    )
    fields = split("line", " ")
    return lines_df.filter(col("line").startswith(prefix)).select(
        fields[0].alias("url_key"),
        fields[1].alias("date"),
        fields[3].cast("long").alias("page_id"),
        fields[4].alias("file"),
        fields[5].cast("long").alias("offset"),
        fields[6].cast("long").alias("length"),
        "position",
    )


def fetch_records(captures_df: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records referenced by ``read_captures`` rows, using one seek per record."""
    uri = folder_uri(captures_df.sparkSession, archive_dir)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = SharedFiles(uri)
        members = (
            files.read(*row.values()) for batch in batches for row in batch.to_pylist()
        )
        streams = (
            io.BytesIO(zlib.decompress(member, GZIP_WBITS)) for member in members
        )
        return _record_batches(next(parse_records(stream)) for stream in streams)

    return captures_df.select("file", "offset", "length").mapInArrow(
        fetch_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Write WARC files and their sorted index runs. Each run is named after its WARC file."""
    pages = (
        page for chunk in text_chunks(batches, "payload") for page in chunk.to_pylist()
    )
    while True:
        buffer, captures = bytearray(), []
        for page in pages:
            member = zlib.compress(
                format_record(page), layout.compression_level, GZIP_WBITS
            )
            # Encode the ID as unsigned fixed-width hex so lexicographic order matches ID order.
            sort_key = (
                f"{url_key(page['url'])} {page['date']} {page['page_id'] + 2**63:016x}"
            )
            captures.append(
                (f"{sort_key} {page['page_id']}", f"{len(buffer)} {len(member)}")
            )
            buffer += member
            if len(buffer) >= layout.file_bytes:
                break
        if not captures:
            return
        files = SharedFiles(uri)
        name = files.write("records", buffer, ".warc.gz")
        lines = sorted(
            f"{capture} {name} {byte_range}" for capture, byte_range in captures
        )
        yield write_run(files, name, lines, layout.block_lines)


def _record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for record in records:
        buffer.append(record)
        estimated_bytes += record["payload_bytes"] + 500
        if estimated_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
