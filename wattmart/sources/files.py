"""Small-file utilities backed by the Hadoop FileSystem that Spark resolves for a path."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint built from a file's modification time and size, or None for a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    write_new_file(spark, temp_path, content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has made {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
