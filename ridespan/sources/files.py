"""Read and write small text files, such as manifests, on any file system Spark supports."""

from __future__ import annotations

import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_claim_lock = threading.Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, as PySpark has no file API."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that PyArrow can resolve from any task."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://")
    )


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, _PATH_CLASS)
        self._fs, self._root = resolve_hadoop_path(spark, self.path)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._entry(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the directory matches a glob such as ``*/notes``."""
        return bool(self._fs.globStatus(self._entry(pattern)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        if not self._fs.exists(self._root):
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._fs.listStatus(self._root, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path}/{name}")
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten.

        Concurrent applications need a file system with an atomic rename that fails if the target
        exists, such as HDFS. On local disks and S3, only one application should write.
        """
        temp_path = self._entry(self._draft(text))
        target_path = self._entry(name)
        with _claim_lock:
            self._fs.mkdirs(target_path.getParent())
            if self._fs.exists(target_path) or not self._fs.rename(
                temp_path, target_path
            ):
                self._fs.delete(temp_path, False)
                raise FileExistsError(f"{self.path}/{name}")

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a file atomically."""
        self.put_in_place(self._draft(text), name)

    def put_in_place(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary file to ``name``, overwriting any existing file."""
        jvm = self._spark._jvm
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(self._fs.getUri(), hadoop_conf)
        file_context.rename(self._entry(temp_name), self._entry(name), options)

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)

    def _draft(self, text: str) -> str:
        name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return name
