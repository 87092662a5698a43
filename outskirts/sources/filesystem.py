"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if a path or glob pattern is empty or matches nothing."""
    if not path:
        raise FileNotFoundError("no path given")
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.globStatus(hadoop_path):
        raise FileNotFoundError(f"no such file or folder: {path}")


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Search a path or glob pattern recursively for the first non-empty file other than ``_SUCCESS``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    for match in filesystem.globStatus(hadoop_path):
        files = filesystem.listFiles(match.getPath(), True)
        while files.hasNext():
            if (
                file := files.next()
            ).getLen() and file.getPath().getName() != "_SUCCESS":
                return file.getPath().toString()
    return None


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file from the driver. Fails if the file already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()
