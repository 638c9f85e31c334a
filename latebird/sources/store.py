"""Versioned storage for a job's named Parquet tables and models.

Each write goes to a new ``<name>/v<number>`` directory and is committed by a ``_COMPLETE`` marker.
Readers use the latest committed version, so a rerun replaces a table atomically, an interrupted
write leaves the previous version readable, and a job can overwrite a table that it is reading.
Nothing is ever deleted. Concurrent writes to the same table are not supported.

A version contains either data files or a manifest of parts: data directories stored alongside the
versions and shared between them. Manifest-based tables can be updated without rewriting unchanged
parts.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latebird.runtime import new_scratch_path
from latebird.sources.ensembles import load_pipeline

_COMMIT_MARKER = "_COMPLETE"
_MANIFEST = "_manifest.json"
_LATEST_VERSION_HINT = "_newest"
_COMPACTED = "compacted"
_HIGH_WATER_MARK = "_through"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class Store:
    """Versioned tables and models under ``folder`` (default: a new shared scratch directory)."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write a new table version and return a DataFrame that reads from it.

        ``check`` validates the written data before the commit and can raise to abort it.
        """
        with self.new_version(name, batch_id) as version_dir:
            df.write.parquet(version_dir)
            written_df = self.spark.read.schema(df.schema).parquet(version_dir)
            if check:
                check(written_df)
        return written_df

    def write_once(
        self, name: str, build: Callable[..., DataFrame], *args: Any
    ) -> DataFrame:
        """Return a table, writing ``build(*args)`` only if no committed version exists."""
        return self.read(name) if self.has(name) else self.write(name, build(*args))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self._read([self.current(name)])

    def read_appended(self, name: str) -> DataFrame:
        """Read the union of all committed versions of an append-only table."""
        dfs = [self._read(paths) for paths in self._merged_and_recent(name) if paths]
        if not dfs:
            raise FileNotFoundError(
                f"{self.folder} holds no complete version of {name}"
            )
        return reduce(DataFrame.unionByName, dfs)

    def compact(self, name: str) -> int:
        """Compact an append-only table's new versions and return the number of versions compacted.

        ``read_appended`` then reads the compacted files instead. Each row is copied only once and
        the source versions are not modified, so a stream can keep appending during compaction.
        """
        _, uncompacted_dirs = self._merged_and_recent(name)
        if uncompacted_dirs:
            with self.new_version(f"{name}/{_COMPACTED}") as version_dir:
                self._read(uncompacted_dirs).hint("rebalance").write.parquet(
                    version_dir
                )
                self._write_text(
                    f"{version_dir}/{_HIGH_WATER_MARK}",
                    str(_parse_version_number(uncompacted_dirs[0])),
                )
        return len(uncompacted_dirs)

    def write_part(
        self, name: str, df: DataFrame, partition_col: str | None = None
    ) -> str:
        """Write an unpublished part and return its path relative to the store root."""
        part_path = f"{name}/part-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{part_path}", partitionBy=partition_col)
        return part_path

    def write_parts(
        self, name: str, df: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Write one part per partition value in a single pass and return paths keyed by value."""
        parent = self.write_part(name, df, partition_col)
        subdirs = (
            child
            for child in self._children(parent)
            if child.startswith(f"{partition_col}=")
        )
        return {child.partition("=")[2]: f"{parent}/{child}" for child in subdirs}

    def read_parts(self, schema: StructType, parts: Iterable[str]) -> DataFrame:
        """Read the given parts using ``schema``. Return an empty DataFrame if there are none."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def publish(
        self,
        name: str,
        schema: StructType,
        parts: Mapping[str, str],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Commit and return a new table version from existing parts, keyed by arbitrary labels."""
        manifest = {"schema": schema.jsonValue(), "parts": dict(parts)}
        with self.new_version(name, batch_id) as version_dir:
            self._write_text(f"{version_dir}/{_MANIFEST}", json.dumps(manifest))
        return self.read_parts(schema, parts.values())

    def parts(self, name: str) -> dict[str, str]:
        """Return the current version's part paths by label (empty before the first ``publish``)."""
        return self._manifest(self.current(name))["parts"] if self.has(name) else {}

    def save_model(self, name: str, model: PipelineModel, **tables: DataFrame) -> None:
        """Save a new model version, including its encoding stages and any associated tables."""
        with self.new_version(name) as version_dir:
            model.write().save(version_dir)
            for table_name, df in tables.items():
                df.write.parquet(f"{version_dir}/{table_name}")

    def load_model(self, name: str) -> PipelineModel:
        """Load the current version of a model."""
        return load_pipeline(self.spark, self.current(name))

    def has(self, name: str) -> bool:
        """Return whether a committed version exists."""
        return any(self.versions(name))

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed.

        Only the current version is checked, because Spark only ever retries the last batch.
        """
        return self.has(name) and self._exists(
            f"{self.current(name)}/_batch-{batch_id}"
        )

    def current(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        for version_dir in self.versions(name):
            return version_dir
        raise FileNotFoundError(f"{self.folder} holds no complete version of {name}")

    def versions(self, name: str, after: int = 0) -> Iterator[str]:
        """Yield the directories of committed versions numbered above ``after``, newest first."""
        for version in range(self._last_started(name), after, -1):
            if self._exists(f"{self._version(name, version)}/{_COMMIT_MARKER}"):
                yield self._version(name, version)

    @contextmanager
    def new_version(self, name: str, batch_id: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        version = self._last_started(name) + 1
        version_dir = self._version(name, version)
        yield version_dir
        if batch_id is not None:
            self._write_text(f"{version_dir}/_batch-{batch_id}", "")
        self._write_text(f"{version_dir}/{_COMMIT_MARKER}", "")
        self._write_text(
            f"{self.folder}/{name}/{_LATEST_VERSION_HINT}", str(version), replace=True
        )

    def _merged_and_recent(self, name: str) -> tuple[list[str], list[str]]:
        """Return the compaction output directories and the uncompacted version directories."""
        compacted = list(self.versions(f"{name}/{_COMPACTED}"))
        high_water_mark = (
            int(self._read_text(f"{compacted[0]}/{_HIGH_WATER_MARK}"))
            if compacted
            else 0
        )
        return compacted, list(self.versions(name, after=high_water_mark))

    def _version(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/v{version:06d}"

    def _last_started(self, name: str) -> int:
        """Return the highest version number, whether committed or not.

        The hint file avoids a directory listing, but may be stale or partially written.
        """
        if not self._exists(f"{self.folder}/{name}"):
            return 0
        with suppress(Py4JJavaError, ValueError):
            version = int(
                self._read_text(f"{self.folder}/{name}/{_LATEST_VERSION_HINT}")
            )
            while self._exists(self._version(name, version + 1)):
                version += 1
            return version
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, self._children(name)))
        return max((int(match[1]) for match in matches), default=0)

    def _read(self, version_dirs: list[str]) -> DataFrame:
        if not self._exists(f"{version_dirs[0]}/{_MANIFEST}"):
            return self.spark.read.parquet(*version_dirs)
        manifests = [self._manifest(version_dir) for version_dir in version_dirs]
        parts = (part for manifest in manifests for part in manifest["parts"].values())
        return self.read_parts(StructType.fromJson(manifests[0]["schema"]), parts)

    def _manifest(self, version_dir: str) -> dict:
        return json.loads(self._read_text(f"{version_dir}/{_MANIFEST}"))

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def _children(self, relative_path: str) -> list[str]:
        entries = self._files.listStatus(self._path(f"{self.folder}/{relative_path}"))
        return [entry.getPath().getName() for entry in entries]

    def _read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def _write_text(self, path: str, text: str, replace: bool = False) -> None:
        with closing(self._files.create(self._path(path), replace)) as stream:
            stream.write(text.encode())


def _parse_version_number(version_dir: str) -> int:
    return int(_VERSION_PATTERN.fullmatch(version_dir.rpartition("/")[2])[1])
