"""Read and write Parquet and CSV tables. By default, reads use explicit schemas and writes overwrite."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.sources import schemas
from scoreloom.sources.files import escape_glob, scanned
from scoreloom.sources.workspace import new_scratch_path

# Writer options for large text output. Higher compression levels are much slower for little gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Empty fields are null. Setting nullValue to a Unicode noncharacter keeps a quoted "" a string.
_NULL_SENTINEL = "\uffff"
# Match lines that parse identically with and without multiLine: all quotes are closed, and Spark's
# line reader would neither drop the line as blank nor strip a byte order mark from it.
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",][^,]*+|)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00- ]++\z|\ufeff)(?>{_CSV_FIELD_PATTERN})(?:,{_CSV_FIELD_PATTERN})*+\z"
)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the ``NAME.parquet`` file or directory with its declared schema or a pruned one."""
    return spark.read.schema(schema or schemas.TABLE_SCHEMAS[name]).parquet(
        f"{folder}/{name}.parquet"
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune work that depends on it."""
    return spark.createDataFrame([], schema).limit(0)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header by position, preserving whitespace, escaped quotes and quoted newlines."""
    return _csv_reader(spark, schema).csv(escape_glob(path), multiLine=True)


def read_csv_parallel(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the same rows as :func:`read_csv`, splitting large files across multiple tasks.

    A file is splittable unless it contains a quoted newline. An initial parallel scan finds the
    unsplittable files, and only those are read in ``multiLine`` mode, each by a single task.
    """
    lines = spark.read.text(escape_glob(path), recursiveFileLookup=True)
    path_col = "_metadata.file_path"
    unsplittable_files = (
        lines.where(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .select(path_col)
        .distinct()
    )
    unsplittable_paths = [row.file_path for row in unsplittable_files.collect()]
    single_line_df = _csv_reader(spark, schema).csv(escape_glob(path))
    if not unsplittable_paths:
        return single_line_df
    multiline_df = _csv_reader(spark, schema).csv(
        list(map(scanned, unsplittable_paths)), multiLine=True
    )
    return single_line_df.where(~F.col(path_col).isin(unsplittable_paths)).union(
        multiline_df
    )


def _csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    options = {"nullValue": _NULL_SENTINEL, "recursiveFileLookup": True}
    return spark.read.options(**_CSV_DIALECT, **options).schema(schema)


def save_csv(rows: DataFrame, path: str | None = None, gzip: bool = False) -> DataFrame:
    """Overwrite a directory with CSV part files (with headers, optionally gzipped) and read it back.

    Sort order is preserved across the part files in file name order. If ``path`` is omitted, the
    output goes to a new directory in the shared scratch space.
    """
    path = path or new_scratch_path(rows.sparkSession, "report")
    rows.write.mode("overwrite").options(
        **_CSV_DIALECT, **(GZIP_OPTIONS if gzip else {})
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def save_table(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Overwrite a Parquet table and read it back. ``path`` defaults to a new scratch path."""
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def append_table(rows: DataFrame, path: str) -> DataFrame:
    """Append a batch to a Parquet table and return the full table.

    Schemas are merged by column name. Missing columns read as null, so no files are rewritten.
    """
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.option("mergeSchema", True).parquet(escape_glob(path))
