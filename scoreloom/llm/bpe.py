"""Linear-time byte-level BPE using longest-match search with backtracking.

Repeatedly merging the lowest-ranked pair yields the unique tokenization in which all adjacent
tokens are *compatible*: running BPE on their concatenated bytes produces the same two tokens
(van Antwerpen and Neubeck, 2024). The encoder therefore picks the longest token compatible with
the previous one and backtracks when there is none. The path to each position is unique, so no
position is reached twice.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.pieces import binary_array, sizes_to_offsets, to_utf8_buffer
from scoreloom.llm.tasks import SLICE_BYTES, broadcast_with_code, slices, make_text_udf
from scoreloom.llm.vocabulary import PieceEncoder, build_split_pattern, read_vocabulary

_NO_MERGE_RANK = float("inf")
_PAIR_CACHE_SIZE = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()})


class BytePairCodec:
    """Column functions for BPE encoding and decoding with a given table of merge ranks.

    They run row by row, without a shuffle. Only the vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._spark = spark
        self._ranks = ranks
        self._encoder = BacktrackingEncoder(ranks, build_split_pattern(spark))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, read_vocabulary(spark, path).splitlines())
        )
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length into token ids. Null or empty text yields an empty array.

        Special tokens are not recognized; their strings are encoded as ordinary text.
        """
        return make_text_udf(self._spark, self._encoder, _TOKEN_IDS_TYPE)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; an unknown id is an error."""
        vocab_broadcast = broadcast_with_code(self._spark, self._tokens)

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for id_lists in slices(batch, _list_lengths(batch), SLICE_BYTES // 4):
                    yield _decode_tokens(vocab_broadcast.value, id_lists)

        return F.arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF, returning ``ids`` and the ``decoded`` bytes."""
        round_trip_fn = partial(_encode_and_decode, self._encoder, self._tokens)
        return make_text_udf(self._spark, round_trip_fn, _ROUND_TRIP_TYPE)(text)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )


class BacktrackingEncoder(PieceEncoder):
    """Per-worker BPE encoder. Bytes are stored as Latin-1 strings, as the automaton needs str."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        super().__init__()
        self._split = re.compile(split_pattern)
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }

    def encode(self, piece: bytes) -> list[int]:
        return [
            self._ranks[token]
            for pretoken in self._split.findall(piece.decode())
            for token in self._tokens(pretoken.encode().decode("latin-1"))
        ]

    def _tokens(self, pretoken: str) -> list[str]:
        if pretoken in self._ranks:
            return [pretoken]
        # The longest untried token at each position. The automaton yields matches ordered by end
        # index, so the longest match for each start position is written last.
        candidates = [""] * len(pretoken)
        for end_index, token in self._automaton.iter(pretoken):
            candidates[end_index + 1 - len(token)] = token

        is_compatible = self._compatible
        longest_prefix = self._shorter
        stack, position = [""], 0
        while position < len(pretoken):
            token = candidates[position]
            if not token:
                position -= len(stack.pop())
                continue
            candidates[position] = longest_prefix[token]
            if is_compatible(stack[-1], token):
                stack.append(token)
                position += len(token)
        return stack[1:]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Each token's longest proper prefix that is also a token; empty for a single byte."""

        def find_longest_prefix(token: str) -> str:
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            return next((prefix for prefix in prefixes if prefix in self._ranks), "")

        return {token: find_longest_prefix(token) for token in self._ranks}

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(partial(_is_valid_token_pair, self._ranks))


def _is_valid_token_pair(rank_of: dict[str, int], left: str, right: str) -> bool:
    """Check whether BPE on the pair's bytes reproduces it. ``left`` is empty for a first token."""
    parts = list(left + right)
    while len(parts) > 1:
        ranks = [
            rank_of.get(first + second, _NO_MERGE_RANK)
            for first, second in pairwise(parts)
        ]
        if (min_rank := min(ranks)) == _NO_MERGE_RANK:
            break
        index = ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == ([left, right] if left else [right])


def _encode_and_decode(
    encoder: PieceEncoder, vocabulary: pa.Array, texts: pa.Array
) -> pa.Array:
    ids = encoder(texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_tokens(vocabulary, ids)], type=_ROUND_TRIP_TYPE
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _decode_tokens(vocabulary: pa.Array, id_lists: pa.Array) -> pa.Array:
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("Cannot decode an id that is null or not in the vocabulary.")
    content, offsets = to_utf8_buffer(tokens)
    return binary_array(
        content, offsets[sizes_to_offsets(_list_lengths(id_lists))]
    ).cast(pa.binary())
