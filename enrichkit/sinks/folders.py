"""Output folders that readers find complete or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob, in order; none if there are none."""
    files, where = _file_system(spark, pattern)
    return sorted(found.getPath().toString() for found in files.globStatus(where) or [])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made."""
    files, where = _file_system(spark, path)
    files.delete(where, True)


@contextmanager
def complete_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Give a folder to write to, which becomes ``path`` once everything is written.

    Until then it lies beside ``path`` under a name that Spark's readers skip.  It takes its
    name in one step, given a file system that renames in one step, as HDFS and local disks
    do.  If writing fails, the folder is removed and ``path`` does not appear."""
    parent, _, name = path.rstrip("/").rpartition("/")
    draft = f"{parent}/.{name}-{uuid.uuid4().hex}"
    files, made = _file_system(spark, draft)
    try:
        yield draft
        _, where = _file_system(spark, path)
        if files.exists(where):
            raise FileExistsError(f"{path} exists already")
        if not files.rename(made, where):
            raise OSError(f"cannot name {draft} {path}")
    except BaseException:
        files.delete(made, True)
        raise
