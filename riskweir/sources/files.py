"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Paths created by each Spark application, keyed by application ID.
_made_by_run: dict[str, set[str]] = {}


class DiskUsage(NamedTuple):
    files: int
    bytes: int


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid several Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the file count and total size in bytes of a file or directory tree."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def create_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class RunFileManager:
    """Creates files and directories, and handles all moves and deletes in the library.

    It only modifies paths created through it in the current run (one Spark application), so an incorrect argument,
    setting or data value can never delete data that existed before the run.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made = _made_by_run.setdefault(spark.sparkContext.applicationId, set())

    def __contains__(self, path: str) -> bool:
        return path in self._made

    def new_folder(self, prefix: str) -> str:
        """Reserve a unique output directory path for a Spark job."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def written_to(self, folder: str) -> list[str]:
        """List job outputs in a directory owned by this run, and track each so it can be moved or deleted."""
        self._require(folder)
        names = [
            name
            for name in list_directory(self._spark, folder)
            if not name.startswith(("_", "."))
        ]
        self._made.update(f"{folder}/{name}" for name in names)
        return names

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = _get_filesystem_and_path(self._spark, temp_path)
        stream = fs.create(hadoop_path, False)
        self._made.add(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except OSError:
            self.remove(temp_path)
            raise

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target`` without overwriting."""
        self._require(source)
        fs, source_path = _get_filesystem_and_path(self._spark, source)
        _, target_path = _get_filesystem_and_path(self._spark, target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise (
                FileExistsError(target)
                if fs.exists(target_path)
                else OSError(f"cannot move {source} to {target}")
            )
        self._made.remove(source)
        self._made.add(target)

    def remove(self, path: str) -> None:
        self._require(path)
        fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"cannot remove {path}")
        self._made.remove(path)

    def try_remove(self, path: str) -> bool:
        """Delete a path if this run created it and the file system allows it. Return whether it was deleted."""
        try:
            self.remove(path)
        except (OSError, Py4JJavaError):
            return False
        return True

    def _require(self, path: str) -> None:
        if path not in self._made:
            raise PermissionError(f"{path} was not created in this run")
