"""Helpers for running this package's vectorized code in Spark tasks, on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scoreloom.sources.files import qualify_path, write_bytes
from scoreloom.sources.workspace import new_scratch_path

# Vectorized code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 2 << 20

ColumnFunction = Callable[..., Column]


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: pa.DataType
) -> ColumnFunction:
    """Wrap a function of Arrow arrays as a UDF whose first argument is a text column.

    ``compute`` is broadcast, so any state it builds or caches is reused across a worker's tasks.
    The text column is sanitized with :func:`readable` first.
    """
    broadcast = broadcast_with_code(spark, compute)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            sizes = pc.binary_length(columns[0]).to_numpy()
            yield from map(
                broadcast.value, *(slices(col, sizes, SLICE_BYTES) for col in columns)
            )

    # Mark as nondeterministic, or the optimizer may re-evaluate it in each expression that uses it.
    udf = F.arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()
    return lambda text, *other_cols: udf(readable(text), *other_cols)


def readable(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` without splitting any text."""
    return slices(texts, pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slices(rows, sizes: np.ndarray, limit: int) -> Iterator:
    """Slice an Arrow array or batch so that each slice, excluding its last row, fits ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield rows.slice(start, end - start)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over a partition's rows, for processing groups that may span batches."""
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of at most ``batch_size`` rows."""
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def broadcast_with_code(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value of bounded size, along with the code executors need to deserialize it."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, so it only needs to be installed on the driver."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("scoreloom"), "scoreloom"):
            zip_file.writestr(name, source)
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
