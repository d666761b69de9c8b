"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Callable
from contextlib import closing

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _open(spark: SparkSession | SparkContext, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _open(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the file and directory names in ``folder``, non-recursively."""
    fs, hadoop_path = _open(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _open(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The path must not already exist."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, src_path), (_, dst_path) = _open(spark, path), _open(spark, new_path)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def make_remover(
    spark: SparkSession | SparkContext, folder: str
) -> Callable[[], object]:
    """Return a callback that deletes a directory named and created by this process, even after ``spark.stop()``."""
    fs, hadoop_path = _open(spark, folder)
    return lambda: fs.delete(hadoop_path, True)


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory named and created by this process."""
    make_remover(spark, folder)()
