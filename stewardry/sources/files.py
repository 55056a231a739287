"""Small-file I/O and directory listings on any file system Spark is configured for (local, HDFS, object stores)."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def join(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join((str(folder).rstrip("/"), *parts))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under the path is added or rewritten. Reads metadata only."""
    if (fs := HadoopFileSystem(spark, path)).is_file(path):
        return fs.stamp(path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    (digest,) = files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return digest or "empty"


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for paths under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def stamp(self, path: str) -> str:
        """Return a file's URI, size and modification time as one string."""
        status = self._system.getFileStatus(self._path(path))
        return (
            f"{self.qualified(path)} {status.getLen()} {status.getModificationTime()}"
        )

    def count(self, folder: str) -> int:
        """Count the non-hidden entries in a folder, or return 0 if it does not exist."""
        if not self.exists(folder):
            return 0
        return len(
            self._system.listStatus(self._path(folder), self._name_filter("[!._]*"))
        )

    def names(self, folder: str) -> list[str]:
        """List the names of the non-hidden entries in a folder."""
        statuses = self._system.listStatus(
            self._path(folder), self._name_filter("[!._]*")
        )
        return [status.getPath().getName() for status in statuses]

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = join(path.rsplit("/", 1)[0], f"_draft-{uuid4().hex}")
        self.write_text(temp_path, text)
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    def make_temporary_folder(self) -> str:
        """Create a uniquely named folder under the root. It is deleted when the application exits."""
        folder = join(self._root, f"scratch-{uuid4().hex}")
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder

    def remove_own(self, folder: str) -> None:
        """Recursively delete a folder. Use only on uniquely named folders that this application created."""
        self._system.delete(self._path(folder), True)
