"""Tests for the backtracking BPE encoder: parity with tiktoken and lossless round trips."""

import base64
import hashlib
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from scoreloom.llm import jobs
from scoreloom.llm.bpe import BacktrackingEncoder, BytePairCodec
from scoreloom.llm.pieces import PieceCache
from scoreloom.llm.vocabulary import (
    SPLIT_PATTERN,
    build_split_pattern,
    get_vocabulary_path,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    lines = Path(get_vocabulary_path(jobs.MERGE_RANKS_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def pattern(spark):
    return build_split_pattern(spark)


@pytest.fixture(scope="module")
def encoders(ranks, pattern):
    return BacktrackingEncoder(ranks, pattern), make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.from_file(
        spark, Path(get_vocabulary_path(jobs.MERGE_RANKS_FILE)).as_uri()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.text(" \n\t\r'stl,.aé×ж1-\xa0\u2003\u3000\x85\x1c中😀"), max_size=4))
def test_splitting_into_pieces_preserves_token_ids(encoders, texts):
    encoder, reference_encoder = encoders
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encoder, texts)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=5),
)
def test_matches_tiktoken_for_arbitrary_ranks_including_unreachable_tokens(
    pattern, tokens, texts
):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    encoded = BacktrackingEncoder(ranks, pattern)(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_pre_tokenization_matches_tiktoken_for_every_code_point(pattern):
    # Every byte merges with these neighbours within a regex match, so any split affects the token IDs.
    pairs = dict.fromkeys(
        pair for byte in BYTE_RANKS for pair in (b"a" + byte, byte + b"1", byte + b"'")
    )
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    encoder = BacktrackingEncoder(ranks, pattern)
    reference_encoder = make_tiktoken_encoder(ranks)
    for start in range(0, len(characters), 50_000):
        text = "".join(
            f"a{char}'s{char}1" for char in characters[start : start + 50_000]
        )
        assert encoder(
            pa.array([text])
        ).values.to_numpy().tolist() == reference_encoder(text)


def test_pair_checks_scale_linearly_with_word_length(ranks, pattern):
    def count_pair_checks(repeats):
        encoder = BacktrackingEncoder(ranks, pattern)
        encoder.encode(b"thereinthe" * repeats)
        return sum(encoder._compatible.cache_info()[:2])

    assert count_pair_checks(10_000) <= 10.1 * count_pair_checks(1_000)


def test_full_cache_recomputes_uncached_pieces_correctly():
    cache = PieceCache(capacity=4, longest=2)
    computed = []

    def upper(piece):
        computed.append(piece)
        return piece.upper()

    pieces = ["a", "b", "c", "d", "e", "long"]
    for _ in range(2):
        assert cache.look_up(pieces, upper) == ["A", "B", "C", "D", "E", "LONG"]
    assert computed == pieces + pieces[3:]


def test_edge_case_documents_round_trip(codec, encoders, odd_docs, no_docs):
    def round_trip(docs_df):
        encoded_df = docs_df.select("doc_id", codec.encode("text").alias("ids"))
        return encoded_df.withColumn("text", codec.decode("ids").cast("string"))

    expected = [
        (i, encoders[1](text or ""), text or "") for i, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(round_trip(odd_docs), expected)
    assert round_trip(no_docs).isEmpty()


def test_invalid_utf8_is_read_as_replacement_characters(spark, codec):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(codec.decode(codec.encode("text"))).first()[0]
        == "a\ufffd".encode()
    )


def test_rejects_unknown_token_id_and_incomplete_vocabulary(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})
    sparse_codec = BytePairCodec(spark, BYTE_RANKS | {b"ab": 300})
    assert (
        spark.range(1)
        .select(sparse_codec.decode(F.lit(None).cast("array<int>")))
        .first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(sparse_codec.decode(F.lit([299]))).collect()


def test_round_trip_job_matches_reference_digests(spark, corpus_dir, corpus, encoders):
    def compute_digests(doc_id, text):
        ids = encoders[1](text)
        contents = [",".join(map(str, ids)), text]
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(content.encode()).hexdigest() for content in contents],
        )

    assert_rows_equal(
        jobs.byte_pair_round_trip(spark, corpus_dir),
        [compute_digests(*row) for row in corpus],
    )
