"""Store a tokenized corpus as a single sharded stream of token ids with random access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.addressable_codes import (
    CodeFileReader,
    encode_levels,
    write_sections,
)
from scoreloom.llm.pieces import binary_array, sizes_to_offsets, list_array
from scoreloom.llm.tasks import (
    SLICE_BYTES,
    readable,
    iter_rows,
    broadcast_with_code,
    ship_library,
    slices,
)
from scoreloom.llm.vocabulary import HuggingFaceEncoder, PieceEncoder, read_vocabulary
from scoreloom.operators.joins import repartition_for_compute
from scoreloom.operators.ordering import OrderedRows
from scoreloom.sources.files import exists, qualify_path, escape_glob
from scoreloom.sources.workspace import materialize

SHARD_TOKENS = 2 << 20

_WRITTEN_SHARD_SCHEMA = "task int, number int, file string, n_docs long, n_tokens long"


class TokenStore:
    """A directory of ``.dac`` shards with a Parquet ``manifest`` that defines their order.

    Tasks write shards directly to the directory, which must be on a file system accessible to both
    Spark and pyarrow. Each task attempt uses unique file names, and the manifest is written last
    and lists only successful attempts. Orphaned files from a lost executor are therefore never read.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._manifest = f"{directory}/manifest"
        self._uri = re.sub("^s3a:", "s3:", qualify_path(spark, directory))
        ship_library(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write the ids in ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort last,
        and rows with a duplicate one are all kept, in deterministic order. Other columns are
        ignored. Each shard holds about ``shard_tokens`` ids, and documents never span shards.
        Raises ``FileExistsError`` if the directory already contains a store.
        """
        if exists(self._spark, self._manifest):
            raise FileExistsError(f"{self._uri} already holds a token store.")
        encoder = broadcast_with_code(
            self._spark,
            HuggingFaceEncoder(read_vocabulary(self._spark, tokenizer_path)),
        )
        write_partition = partial(
            _write_shards,
            uri=self._uri,
            encoder=encoder,
            end_id=end_id,
            limit=shard_tokens,
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        # Sort before tokenizing, because range partitioning evaluates its input twice.
        written_shards = materialize(
            docs.select(F.col("doc_id").cast("long"), readable("text").alias("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _WRITTEN_SHARD_SCHEMA)
        )
        ordered = OrderedRows.of(written_shards, [], ["task", "number"])
        with_offsets = ordered.before("start", F.sum, F.col("n_tokens")).rows
        manifest = with_offsets.select(
            "file", "n_docs", "n_tokens", F.zeroifnull("start").alias("start")
        )
        manifest.write.parquet(self._manifest)

    def shards(self) -> DataFrame:
        """Read the manifest: each shard's ``file``, ``n_docs``, ``n_tokens`` and ``start`` offset."""
        return self._spark.read.parquet(escape_glob(self._manifest))

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        ``ids`` is an array column, or a binary column of little-endian uint32 values if ``packed``.
        """
        ids_type = "binary" if packed else "array<int>"
        return repartition_for_compute(self.shards(), "start").mapInArrow(
            partial(_read_documents, uri=self._uri, packed=packed),
            f"doc_id long, start long, n_tokens long, ids {ids_type}",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token ``id`` at each stream ``position`` without decoding adjacent tokens.

        Null and out-of-range positions are dropped.
        """
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        position = F.col("position")
        # Fixed-width bins turn the range join between positions and shards into an equi-join.
        bins = F.sequence(
            F.floor(start / SHARD_TOKENS), F.floor((end - 1) / SHARD_TOKENS)
        )
        return (
            positions.select(
                position.cast("long"), F.floor(position / SHARD_TOKENS).alias("at")
            )
            .join(self.shards().withColumn("at", F.explode(bins)), "at")
            .where((start <= position) & (position < end))
            .select("file", "start", "position")
            .sortWithinPartitions("position")
            .mapInArrow(partial(_read_tokens, uri=self._uri), "position long, id int")
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Broadcast,
    end_id: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    file_system, directory = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for shard_index, shard in enumerate(_encode_shards(batches, encoder.value, limit)):
        sizes = pc.list_value_length(shard["ids"]).to_numpy()
        ids = np.insert(
            pc.list_flatten(shard["ids"]).to_numpy(), np.cumsum(sizes), end_id
        )
        doc_sections = {
            "doc_ids": shard["doc_id"].fill_null(0).to_numpy().astype("<i8"),
            "unnumbered": shard["doc_id"].is_null().to_numpy(),
            "doc_bounds": sizes_to_offsets(sizes + 1).astype("<i8"),
        }
        name = f"{partition_id:06d}-{shard_index:06d}-{uuid.uuid4().hex}.dac"
        file_system.create_dir(directory)
        with file_system.open_output_stream(f"{directory}/{name}") as stream:
            write_sections(stream, doc_sections | encode_levels(ids))
        shard_key = {
            "task": pa.array([partition_id], pa.int32()),
            "number": pa.array([shard_index], pa.int32()),
        }
        yield pa.record_batch(
            shard_key | {"file": [name], "n_docs": [len(shard)], "n_tokens": [len(ids)]}
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, limit: int
) -> Iterator[pa.Table]:
    buffer, num_tokens = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for docs in slices(batch, sizes, min(SLICE_BYTES, limit)):
            ids = encoder(docs["text"])
            buffer.append(pa.record_batch({"doc_id": docs["doc_id"], "ids": ids}))
            num_tokens += len(ids.values) + len(docs)
            if num_tokens >= limit:
                yield pa.Table.from_batches(buffer)
                buffer, num_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@contextmanager
def _open_shard(uri: str, name: str) -> Iterator[CodeFileReader]:
    file_system, directory = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{directory}/{name}") as file:
        yield CodeFileReader(file)


def _read_documents(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        with _open_shard(uri, shard["file"]) as reader:
            doc_ids = pa.array(
                reader.section("doc_ids"), mask=reader.section("unnumbered")
            )
            offsets, token_ids = reader.section("doc_bounds"), reader.ids(
                0, len(reader)
            )
        if packed:
            ids = binary_array(token_ids, offsets * 4).cast(pa.binary())
        else:
            ids = list_array(token_ids.astype(np.int32), offsets)
        starts = shard["start"] + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )


def _read_tokens(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions_by_shard = (
            pa.table(batch)
            .group_by(["file", "start"])
            .aggregate([("position", "list")])
        )
        for shard in positions_by_shard.to_pylist():
            offsets = [position - shard["start"] for position in shard["position_list"]]
            with _open_shard(uri, shard["file"]) as reader:
                ids = [reader.ids(offset, offset + 1).item() for offset in offsets]
            yield pa.record_batch(
                {"position": shard["position_list"], "id": pa.array(ids, pa.int32())}
            )
