"""Utilities for listing and writing files on any file system Spark is configured for."""

import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMMIT_MARKER = "_SUCCESS"


class FileStatus(NamedTuple):
    """Total size in bytes and modification time in epoch milliseconds of a file or folder."""

    size: int
    modified: int


class VersionedFolder:
    """Versioned storage for a table or model, with one numbered subfolder per version.

    The current version is the latest committed one, so a failed write has no effect and readers
    of earlier versions are unaffected. Versions are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, marker: str = COMMIT_MARKER):
        self._spark = spark
        self._folder = folder
        self._marker = marker

    def committed(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return list_committed_folders(
            self._spark, f"{self._folder}/v[0-9]*", self._marker
        )

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if versions := self.committed():
            return versions[-1]
        raise FileNotFoundError(f"Nothing has been stored at {self._folder}")

    def new(self) -> str:
        """Return an unused path for the next version, which becomes current once committed."""
        version_paths = glob_paths(self._spark, f"{self._folder}/v[0-9]*")
        max_version = max(
            (int(re.search(r"/v(\d+)[^/]*$", path)[1]) for path in version_paths),
            default=0,
        )
        return f"{self._folder}/v{max_version + 1:08d}-{uuid.uuid4().hex[:8]}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return sorted(match.getPath().toString() for match in matches or [])


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def status(spark: SparkSession, path: str) -> FileStatus | None:
    """Return the size and modification time of a file or folder, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    size = file_system.getContentSummary(hadoop_path).getLength()
    return FileStatus(
        size, file_system.getFileStatus(hadoop_path).getModificationTime()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same in any process."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_committed_folders(
    spark: SparkSession, pattern: str, marker: str = COMMIT_MARKER
) -> list[str]:
    """Return the folders that match the pattern and contain the commit marker."""
    return [
        path.removesuffix(f"/{marker}")
        for path in glob_paths(spark, f"{pattern}/{marker}")
    ]


def new_attempt_path(folder: str) -> str:
    """Return a unique subfolder path, so a retry never overwrites a failed write attempt."""
    return f"{folder}/{uuid.uuid4().hex[:8]}"


def committing_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for a new folder that writes the commit marker on success."""
    writer = df.write.format("parquet")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Safe to call on executors.

    The input path must be absolute or fully qualified (see `qualify_path`).
    """
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
