"""Directory and small-file utilities for any Hadoop file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Spark writes this file last, after all task output has been committed.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def get_partition_sizes(spark: SparkSession, path: str, depth: int) -> dict[str, int]:
    """Return the size in bytes of each partition directory ``depth`` levels under ``path``, keyed by relative path."""
    fs, pattern = _resolve_hadoop_path(spark, path + "/*=*" * depth)
    sizes = {}
    for status in fs.globStatus(pattern):
        segments = status.getPath().toString().split("/")
        sizes["/".join(segments[len(segments) - depth :])] = fs.getContentSummary(
            status.getPath()
        ).getLength()
    return sizes


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    Only file metadata is read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"
