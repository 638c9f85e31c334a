"""Readers and writers for incoming text files, plain or compressed, and well-formed CSV tables.

An incoming file is identified by its name. It is either one physical file or a folder
``file=<name>.parts`` of numbered part files, which lets many tasks write one very large file. A
name that is not path-safe is replaced by its digest, and stored in a mapping table alongside the
folders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    split_part,
    struct,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from latebird.operators.joins import LookupTable
from latebird.sources.store import Store

# Quotes are escaped by doubling. The default charToEscapeQuoteEscaping drops NUL characters.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_DIALECT = {"header": True, **QUOTE_ESCAPE_OPTIONS}
_PARTS_PREFIX, _PARTS_SUFFIX = "file=", ".parts"
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9._-]{1,100}\z"
# Spark's readers ignore folders that start with an underscore.
_NAME_MAPPING_FOLDER = "_names"
# Readers strip a byte order mark at the start of a file, so it is escaped in part files.
_BYTE_ORDER_MARK, _ESCAPE = "\ufeff", "\x1b"


def restore_files(lines: DataFrame, folder: str, compression: str = "bzip2") -> None:
    """Write archived lines (line_id, file_name, line_text) back out as files in a new folder."""
    name = col("file_name")
    text = col("line_text")
    is_safe = name.rlike(_SAFE_NAME_PATTERN)
    digest = concat(lit("~"), sha2(name, 256))
    parts_folder = concat(when(is_safe, name).otherwise(digest), lit(_PARTS_SUFFIX))
    needs_escape = text.startswith(_BYTE_ORDER_MARK) | text.startswith(_ESCAPE)
    escaped_text = when(needs_escape, concat(lit(_ESCAPE), text)).otherwise(text)
    (
        lines.select(
            parts_folder.alias("file"), "line_id", escaped_text.alias("line_text")
        )
        .repartitionByRange("file", "line_id")
        .sortWithinPartitions("file", "line_id")
        .drop("line_id")
        .write.partitionBy("file")
        .text(folder, compression=compression)
    )
    unsafe_names = lines.select(name).filter(~is_safe)
    if not unsafe_names.isEmpty():
        mapping = unsafe_names.distinct().select(
            digest.alias("file_name"), name.alias("real_name")
        )
        Store(lines.sparkSession, folder).write(_NAME_MAPPING_FOLDER, mapping)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as rows of (line_id, file_name, line_text).

    Compression is inferred from the file extension. Plain and bzip2 files are split across tasks.
    ``line_id`` sorts by file name, then by position in the file.
    """
    lines = scan_lines(spark.read, folder).withColumn(
        "row", monotonically_increasing_id()
    )
    line_id = struct("file_name", "part_number", "block_start", "row").alias("line_id")
    return with_original_file_names(lines, folder).select(
        line_id, "file_name", "line_text"
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines under ``folder`` with their file and block metadata, as a batch or a stream.

    Lines end in LF or CRLF. Restored part files use only LF, so a trailing CR in them is preserved.
    """
    parent = col("parent")
    basename = col("_metadata.file_name")
    text = col("value")
    is_part = parent.startswith(_PARTS_PREFIX) & parent.endswith(_PARTS_SUFFIX)
    name_length = length(parent) - len(_PARTS_PREFIX + _PARTS_SUFFIX)
    name = when(is_part, substring(parent, len(_PARTS_PREFIX) + 1, name_length))
    part_number = when(is_part, split_part(basename, lit("-"), lit(2))).try_cast("int")
    line = (
        when(is_part & text.startswith(_ESCAPE), substr(text, lit(2)))
        .when(~is_part & text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
    )
    path_tail = substring_index("_metadata.file_path", "/", -2)
    return (
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(text, "_metadata", substring_index(path_tail, "/", 1).alias("parent"))
        .select(
            name.otherwise(_percent_decode(basename)).alias("file_name"),
            part_number.alias("part_number"),
            col("_metadata.file_block_start").alias("block_start"),
            line.alias("line_text"),
        )
    )


def with_original_file_names(lines: DataFrame, folder: str) -> DataFrame:
    """Restore the file names that ``restore_files`` replaced with digests in ``folder``."""
    store = Store(lines.sparkSession, folder)
    if not store.has(_NAME_MAPPING_FOLDER):
        return lines
    joined = LookupTable.of_table(
        store.read(_NAME_MAPPING_FOLDER), ["file_name"]
    ).attach(lines)
    return joined.withColumn("file_name", coalesce("real_name", "file_name")).drop(
        "real_name"
    )


def file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def _percent_decode(path_segment: Column) -> Column:
    """Decode a percent-encoded path segment, preserving literal plus signs."""
    return url_decode(replace(path_segment, lit("+"), lit("%2B")))


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files with a header, plain or compressed, treating ``NA`` as null.

    If no schema is given it is inferred, which costs a second pass. For files that may contain
    malformed lines, use ``read_lines`` and ``parse_lines``.
    """
    return spark.read.csv(
        path,
        schema,
        inferSchema=schema is None,
        nullValue="NA",
        mode="FAILFAST",
        **_CSV_DIALECT
    )


def write_export(df: DataFrame, folder: str) -> None:
    """Write a DataFrame that has no nulls as CSV files with a header, preserving whitespace."""
    df.write.csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_DIALECT
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export written by ``write_export``."""
    df = spark.read.csv(
        folder, schema, multiLine=True, lineSep="\n", mode="FAILFAST", **_CSV_DIALECT
    )
    # The reader parses empty strings as null. Exports have no nulls, so convert them back.
    return df.fillna("")
