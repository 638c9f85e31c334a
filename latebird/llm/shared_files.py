"""File I/O for tasks, in a directory that is accessible to all executors."""

import hashlib
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's full URI as Spark resolves it, so that tasks use the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toASCIIString()


class SharedFiles:
    """An immutable, content-addressed file store on any file system that PyArrow supports."""

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(uri)

    def write(self, subfolder: str, content: bytes, extension: str) -> str:
        """Write a file and return its relative path.

        The write is atomic and idempotent: a retried task overwrites it with identical content.
        """
        relative_path = (
            f"{subfolder}/{hashlib.sha256(content).hexdigest()[:32]}{extension}"
        )
        temp_path = f"{self._root}/{subfolder}/.{uuid.uuid4().hex}"
        self._files.create_dir(f"{self._root}/{subfolder}")
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, f"{self._root}/{relative_path}")
        return relative_path

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file to read its raw bytes."""
        return self._files.open_input_file(f"{self._root}/{relative_path}")

    def read(self, relative_path: str, offset: int, length: int) -> bytes:
        """Read ``length`` bytes from a file, starting at ``offset``."""
        with self.open(relative_path) as file:
            return file.read_at(length, offset)
