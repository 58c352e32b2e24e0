"""Test token shards: exact round trips, random access and orphaned files from failed attempts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoreloom.llm import jobs
from scoreloom.llm.addressable_codes import (
    CodeFileReader,
    encode_levels,
    write_sections,
)
from scoreloom.llm.token_store import TokenStore
from scoreloom.llm.vocabulary import HuggingFaceEncoder, get_vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS

END_TOKEN_ID = 7


class CountingFile:
    def __init__(self, content):
        self._content = content
        self.bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self._content[offset : offset + size]


def serialize_ids(ids):
    stream = pa.BufferOutputStream()
    write_sections(stream, encode_levels(ids))
    return stream.getvalue().to_pybytes()


def make_reference_tokenizer(name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(tokenizer, rows):
    texts = [text or "" for _, text in rows]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("vocabulary", [1, 256, 257, 200_000])
def test_ranges_round_trip_and_single_token_lookup_reads_few_bytes(vocabulary):
    rng = np.random.default_rng(vocabulary)
    ids = rng.integers(vocabulary, size=150_001)
    file = CountingFile(serialize_ids(ids))
    reader = CodeFileReader(file)
    for start, end in [(0, len(ids)), (5, 5), (511, 1025), (len(ids) - 1, len(ids))]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    for position in rng.integers(len(ids), size=200).tolist():
        file.bytes_read = 0
        assert (
            reader.ids(position, position + 1) == ids[position]
            and file.bytes_read < 150
        )
    with pytest.raises(IndexError):
        reader.ids(0, len(ids) + 1)


def test_frequent_ids_encode_to_about_one_byte():
    ids = 50_000 - np.random.default_rng(0).zipf(1.5, 100_000) % 50_000
    assert len(serialize_ids(ids)) < 1.35 * len(ids)


def test_rejects_invalid_or_truncated_file():
    with pytest.raises(ValueError, match="not a file"):
        CodeFileReader(CountingFile(b"made-up rubbish"))
    with pytest.raises(ValueError, match="ends inside"):
        CodeFileReader(CountingFile(serialize_ids(np.arange(1000))[:-1])).ids(0, 1000)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rows = [*EDGE_CASE_DOCUMENTS, (0, " ".join(map(chr, range(0x500))))]
    texts = pa.array([text or "" for _, text in rows])
    encoder = HuggingFaceEncoder(make_reference_tokenizer(name).to_str().encode())
    assert encoder(texts).to_pylist() == reference_token_ids(
        make_reference_tokenizer(name), rows
    )


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_documents_form_contiguous_stream_across_shards(
    spark, odd_docs, tmp_path
):
    store_dir = tmp_path / "tokens [new] é"
    store_dir.mkdir()
    (store_dir / "000000-000000-lost.dac").write_bytes(
        b"left by a made-up failed attempt"
    )
    store = TokenStore(spark, str(store_dir))
    store.write(
        odd_docs,
        get_vocabulary_path(jobs.TOKENIZER_FILE),
        END_TOKEN_ID,
        shard_tokens=100,
    )
    assert store.shards().count() > 8

    rows = store.documents().orderBy("start").collect()
    stream = [token for row in rows for token in row.ids]
    assert all(row.ids == stream[row.start : row.start + row.n_tokens] for row in rows)
    sorted_doc_ids = sorted(
        (i for i, _ in EDGE_CASE_DOCUMENTS), key=lambda i: (i is None, i)
    )
    assert [row.doc_id for row in rows] == sorted_doc_ids
    expected = zip(
        EDGE_CASE_DOCUMENTS,
        reference_token_ids(make_reference_tokenizer(), EDGE_CASE_DOCUMENTS),
    )
    assert_rows_equal(
        store.documents()["doc_id", "ids"],
        [(i, [*ids, END_TOKEN_ID]) for (i, _), ids in expected],
    )

    valid_positions = [*range(0, len(stream), 997), len(stream) - 1, 0]
    positions_df = spark.createDataFrame(
        zip([*valid_positions, -1, len(stream), None]), "position long"
    )
    assert_rows_equal(
        store.tokens_at(positions_df), [(pos, stream[pos]) for pos in valid_positions]
    )
    with pytest.raises(FileExistsError):
        store.write(odd_docs, get_vocabulary_path(jobs.TOKENIZER_FILE), END_TOKEN_ID)


def test_empty_input_produces_empty_store(spark, no_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(no_docs, get_vocabulary_path(jobs.TOKENIZER_FILE), END_TOKEN_ID)
    assert store.documents().isEmpty()


def test_stored_tokens_job_round_trips_corpus(spark, corpus_dir, corpus):
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        sorted(corpus), reference_token_ids(make_reference_tokenizer(), sorted(corpus))
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert_rows_equal(jobs.stored_tokens(spark, corpus_dir), expected)
