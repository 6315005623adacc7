"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI, such as one returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark lists it."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def nearest_existing(self) -> str:
        """Return this path if it exists, otherwise its nearest existing ancestor, without a trailing slash."""
        path = self._files.makeQualified(self._path)
        while not path.isRoot() and not self._files.exists(path):
            path = path.getParent()
        return path.toString().rstrip("/")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_in_bytes(self) -> int:
        """Return the size of this file, or the total size of this directory's contents."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_schema(self) -> str:
        """Return the schema string from this file's Parquet footer, including logical types."""
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        return (
            reader.readFooter(self._files.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    def create(self, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory and any missing parents. Does nothing if it already exists."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")


class TemporaryFolder(SharedPath):
    """A temporary directory, deleted no later than application exit. Raises ``FileExistsError`` if the path exists."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
