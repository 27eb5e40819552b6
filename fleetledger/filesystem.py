"""File operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_scan_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file of ``df``, including empty files that produce no rows."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("file_path")


class HadoopFolder:
    """A folder on a Hadoop-compatible file system. Names passed to its methods are relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._fs.makeQualified(self._hadoop_path(self.root)).toString()

    @property
    def on_disk(self) -> Path | None:
        """The local path of the folder, or None if it is not on a local or mounted disk."""
        uri = self._fs.makeQualified(self._hadoop_path(self.root)).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def size_in_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def subfolders(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        children = self._fs.listStatus(self._resolve(name))
        return sorted(
            f"{name}/{child.getPath().getName()}"
            for child in children
            if child.isDirectory()
        )

    def change_suffix(self, old: str, new: str, within: str = ".") -> None:
        """Change the file suffix from ``old`` to ``new`` in the folders matching the glob ``within``."""
        for file_status in self._fs.globStatus(self._resolve(f"{within}/*{old}")):
            path = file_status.getPath()
            if not self._fs.rename(
                path,
                self._hadoop_path(
                    path.getParent(), path.getName().removesuffix(old) + new
                ),
            ):
                raise OSError(f"cannot rename {path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(self.path(name))

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))


class ManagedFolder(HadoopFolder):
    """A new folder with a random name. The library only ever deletes from managed folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{str(parent).rstrip('/')}/{self.name}")

    def delete(self, subfolder: str = ".") -> None:
        self._fs.delete(self._resolve(subfolder), True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._resolve("."))
