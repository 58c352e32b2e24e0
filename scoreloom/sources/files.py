"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, for other libraries."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob characters in a path. Writers treat paths literally, but readers expand globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scanned(file_path: str) -> str:
    """URL-decode and glob-escape a ``_metadata.file_path`` value so it matches only that file."""
    return escape_glob(unquote(file_path))


class CommitLog:
    """A directory of sequentially numbered JSON entries; the latest defines what readers see.

    An entry is renamed to its final path only once it is fully written, so each commit becomes
    visible atomically. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        number = self._last_number()
        return (
            json.loads(read_bytes(self._spark, self._entry_path(number)))
            if number
            else {}
        )

    def record(self, entry: dict) -> None:
        """Append an entry to the log."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        write_bytes(self._spark, temp_path, json.dumps(entry).encode())
        file_system, temp_hadoop_path = _resolve_hadoop_path(self._spark, temp_path)
        path = self._entry_path(self._last_number() + 1)
        if not file_system.rename(
            temp_hadoop_path, _resolve_hadoop_path(self._spark, path)[1]
        ):
            raise OSError(f"Could not record {path}. Is another job writing there?")

    def _entry_path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"

    def _last_number(self) -> int:
        """Find the latest entry number. Numbers are contiguous, so exponential search avoids a listing."""
        step = 1
        while exists(self._spark, self._entry_path(self._seen + step)):
            self._seen += step
            step *= 2
        while step := step // 2:
            if exists(self._spark, self._entry_path(self._seen + step)):
                self._seen += step
        return self._seen


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
