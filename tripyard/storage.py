"""File system utilities for cluster storage, and working directories for intermediate data.

Only metadata passes through this module; rows are read and written by Spark.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tripyard.session import is_local

_SUCCESS_MARKER = "_SUCCESS"
_LOCAL_FOLDER_LOCK = threading.Lock()


@dataclass(frozen=True)
class FileEntry:
    """File or directory metadata. ``modified`` is in milliseconds since the epoch."""

    path: str
    size: int
    modified: int
    is_folder: bool

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]


class Storage:
    """Hadoop FileSystem wrapper that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("fs.Path")

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._hadoop_class("io.compress.CompressionCodecFactory")(self._conf)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def entries(self, folder: str, pattern: str = "*") -> list[FileEntry]:
        """List a directory's direct children that match a glob pattern, sorted by name.

        Returns an empty list if the directory does not exist.
        """
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        matches = (
            FileEntry(
                s.getPath().toString(),
                s.getLen(),
                s.getModificationTime(),
                s.isDirectory(),
            )
            for s in fs.listStatus(
                hadoop_path, self._hadoop_class("fs.GlobFilter")(pattern)
            )
        )
        return sorted(matches, key=lambda entry: entry.name)

    def partitions(self, table_path: str, column: str) -> dict[str, str]:
        """Map each value of a table's partition column to its directory."""
        entries = self.entries(table_path, f"{column}=*")
        return {entry.name.removeprefix(f"{column}="): entry.path for entry in entries}

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._resolve(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def is_finished(self, output: str) -> bool:
        """Return whether an output of :func:`write_output` has its ``_SUCCESS`` marker."""
        return self.exists(f"{output}/{_SUCCESS_MARKER}")

    def mark_finished(self, output: str) -> None:
        """Add a ``_SUCCESS`` marker to a complete Parquet output, as :func:`write_output` does."""
        self.touch(f"{output}/{_SUCCESS_MARKER}")

    def first_line(self, path: str) -> str:
        """Read only the first line of a plain or compressed text file."""
        fs, hadoop_path = self._resolve(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            line = self._hadoop_class("io.Text")()
            self._hadoop_class("util.LineReader")(stream, b"\n").readLine(line)
            return line.toString().removeprefix("\N{BYTE ORDER MARK}")
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def write_line(self, path: str, line: str) -> None:
        """Atomically write a new file containing a single line."""
        with self.temporary_path(path.rpartition("/")[0], "_draft") as temp_path:
            fs, hadoop_path = self._resolve(temp_path)
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(f"{line}\n".encode())
            self.move(temp_path, path)

    def join_files(self, part_paths: Sequence[str]) -> str:
        """Concatenate a directory's part files and return the path of the result.

        Uses native concat where supported, which may remove the parts. Otherwise copies the bytes.
        """
        if len(part_paths) == 1:
            return part_paths[0]
        output_path = f"{part_paths[0]}.joined"
        fs, hadoop_path = self._resolve(output_path)
        if fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
            sources = SparkContext._gateway.new_array(self._path, len(part_paths))
            sources[:] = [self._path(part_path) for part_path in part_paths]
            self.touch(output_path)
            fs.concat(hadoop_path, sources)
            return output_path
        with closing(fs.create(hadoop_path)) as target:
            for part_path in part_paths:
                with closing(fs.open(self._path(part_path))) as stream:
                    stream.transferTo(target)
        return output_path

    def set_modified(self, path: str, mtime_ms: int) -> None:
        """Set the modification time of a file or directory."""
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, mtime_ms, -1)

    def touch(self, path: str) -> None:
        """Write an empty file, timestamped by the storage system's clock."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path).close()

    @contextmanager
    def temporary_path(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique path under ``parent`` and delete it recursively on exit."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)


def write_output(rows: DataFrame, output: str) -> None:
    """Overwrite a Parquet output, adding a ``_SUCCESS`` marker once every task has committed."""
    committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    rows.write.options(**committer_options).mode("overwrite").parquet(output)


def recover_interrupted_appends(spark: SparkSession, folder: str) -> None:
    """Commit the task output that an interrupted append left in a table's directory.

    Completed tasks keep their files under ``_temporary`` until their job commits, and the next job
    to commit publishes all of them. An empty append must therefore run before a restart can
    determine which rows are missing. The directory must have no concurrent writers.
    """
    if Storage(spark).exists(f"{folder}/_temporary"):
        # A partitioned write of an empty DataFrame creates no data files.
        empty_df = spark.range(0).selectExpr("id", "id AS part")
        empty_df.write.partitionBy("part").mode("append").parquet(folder)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate data: ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _LOCAL_FOLDER_LOCK:
        return f"file:{_local_folder().name}"


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tripyard-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for data that backs a returned DataFrame."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it on exit."""
    with Storage(spark).temporary_path(shared_folder(spark), purpose) as folder:
        yield folder


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back.

    The result has truncated lineage and a known size, and survives executor loss.
    """
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
