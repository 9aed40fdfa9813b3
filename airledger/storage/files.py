"""Hadoop FileSystem utilities for file operations that Spark's readers and writers do not provide."""

import os
import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_filename(spark: SparkSession, directory: str, suffix: str) -> str | None:
    """Return the lexicographically last filename in ``directory`` ending in ``suffix``, or None if none match."""
    fs, pattern = _resolve(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", directory) + f"/*{suffix}"
    )
    sorted_statuses = fs.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file if it does not exist, and return whether this call created it.

    On HDFS and on local or mounted disks, only one concurrent caller succeeds. Object stores that
    implement rename as a copy can only reject later callers, not concurrent ones.
    """
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    (fs, source), (_, target) = _resolve(spark, temp_path), _resolve(spark, path)
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(target) and fs.rename(source, target)
        # A local rename would overwrite an existing file, whereas creating a hard link fails.
        os.link(
            *[
                fs.makeQualified(hadoop_path).toUri().getPath()
                for hadoop_path in (source, target)
            ]
        )
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(source, False)


def remove_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory if it exists."""
    fs, hadoop_path = _resolve(spark, directory)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
