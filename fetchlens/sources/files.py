"""Basic file operations on any file system that Spark supports (HDFS, object stores, local)."""

from pyspark.sql import SparkSession

# Random hexadecimal ids account for most of the data size, and the default codec cannot compress them.
PARQUET_CODEC = "zstd"


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self.path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.hadoop = self.path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self.hadoop.makeQualified(self.path(path)).toString()

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.path(path))

    def make_folder(self, path: str) -> None:
        self.hadoop.mkdirs(self.path(path))

    def names_in(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        entries = self.hadoop.listStatus(self.path(directory))
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self.hadoop.getContentSummary(self.path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self.hadoop.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self.hadoop.create(self.path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Only pass paths created by the current run."""
        self.hadoop.delete(self.path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self.hadoop.rename(self.path(source), self.path(target)):
            raise OSError(f"could not move {source} to {target}")
