"""File system utilities that use the same Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Object stores implement a rename as a copy, so run renames concurrently.
CONCURRENT_RENAMES = 32


class Folder:
    """A folder on HDFS, an object store or local disk, used for marker files and listings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_type(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return an entry's fully qualified URI, which resolves the same way everywhere."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder; empty if it is missing."""
        if not self.has(subfolder):
            return []
        statuses = self._fs.listStatus(self._locate(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or folder, including subfolders."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the target exists or the rename fails."""
        if self.has(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def replace_suffix(self, suffix: str, new_suffix: str) -> None:
        """Rename every entry that ends in ``suffix`` to end in ``new_suffix``."""
        stems = [
            name.removesuffix(suffix) for name in self.names() if name.endswith(suffix)
        ]
        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda stem: self.rename(stem + suffix, stem + new_suffix), stems
                )
            )

    def create_temporary(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return self.child(name)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a new, uniquely named subfolder and delete it when the context exits."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        try:
            yield Folder(self.spark, self.child(name))
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_type(self.child(name))


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from one Parquet file's footer, plus any partition columns.

    Spark's schema inference reads the same metadata, but submits a cluster job to do so.
    """
    partitions_df = spark.read.schema(StructType()).parquet(path)
    files = partitions_df._jdf.inputFiles()
    if not len(files):
        return partitions_df.columns
    parquet = spark._jvm.org.apache.parquet.hadoop
    first_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(first_path, hadoop_conf)
    )
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return [fields[i].getName() for i in range(len(fields))] + partitions_df.columns
    finally:
        reader.close()
