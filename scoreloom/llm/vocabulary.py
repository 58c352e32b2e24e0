"""Load vocabulary files and encode pre-tokenized text with a byte-level vocabulary."""

import codecs
import json
import os
import string
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from scoreloom.llm.pieces import (
    PieceCache,
    DictionaryEncodedPieces,
    byte_lookup_table,
    list_array,
)
from scoreloom.sources.files import read_bytes

# Pre-tokenization regex applied before byte-level BPE merges. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The letter and number classes grow with each Unicode release. This version matches tiktoken 0.14.
UNICODE_VERSION = "16.0"

# Control characters, the space, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_ASCII_LETTERS = byte_lookup_table(string.ascii_letters.encode())
_ASCII_VISIBLE = byte_lookup_table(bytes(range(0x21, 0x7F)))
_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
# Lead bytes of Latin and Cyrillic letters, and trailing bytes of the two math signs in that range.
_LETTER_LEAD_BYTES = byte_lookup_table(bytes([*range(0xC3, 0xCA), 0xD0, 0xD1]))
_MATH_SIGN_TRAIL_BYTES = byte_lookup_table("×÷".encode()[1::2])

# Byte-level models map printable bytes to their Latin-1 characters and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(value)
        if value in _NON_PRINTABLE_BYTES
        else value
    )
    for value in range(256)
)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{directory}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a driver-local path or any URI that Spark can open."""
    return read_bytes(spark, path) if "://" in path else Path(path).read_bytes()


def build_split_pattern(
    spark: SparkSession, unicode_version: str = UNICODE_VERSION
) -> str:
    """Translate ``SPLIT_PATTERN`` for Python's ``re``, pinning its classes to one Unicode version.

    This keeps token ids independent of any package's Unicode tables. Spark's ICU library provides
    the version in which each character was added.
    """

    def expand_char_class(name: str) -> str:
        unicode_set = spark._jvm.com.ibm.icu.text.UnicodeSet(
            f"[[:{name}:]&[:Age={unicode_version}:]]"
        )
        # Mutating the set makes toPattern return explicit ranges instead of the original pattern.
        return unicode_set.complement().complement().toPattern(True)[1:-1]

    letters, numbers, spaces = map(expand_char_class, ["L", "N", "White_Space"])
    return (
        SPLIT_PATTERN.replace(r"\s\p{L}\p{N}", spaces + letters + numbers)
        .replace(r"\p{L}", f"[{letters}]")
        .replace(r"\p{N}", f"[{numbers}]")
        .replace(r"\s", f"[{spaces}]")
        .replace(r"\S", f"[^{spaces}]")
    )


def find_split_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where ``SPLIT_PATTERN`` starts a match regardless of wider context.

    Splitting a text at these boundaries does not change its matches.
    """
    is_visible = np.append(~_WHITESPACE_LEAD_BYTES.take(content), False)
    padded = np.append(np.zeros(2, np.uint8), content)
    # A space attaches to the following word.
    is_boundary = (content == ord(" ")) & is_visible[1:]
    # A word ends before punctuation.
    punctuation = np.flatnonzero(_PUNCTUATION.take(content))
    lead = padded[punctuation]
    last = padded[punctuation + 1]
    is_boundary[punctuation] = (
        _ASCII_LETTERS[last] | _LETTER_LEAD_BYTES[lead] & ~_MATH_SIGN_TRAIL_BYTES[last]
    )
    # A single newline between visible characters is a separate match.
    newlines = np.flatnonzero(content == ord("\n"))
    newlines = newlines[_ASCII_VISIBLE[padded[newlines + 1]] & is_visible[newlines + 1]]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    return is_boundary


class PieceEncoder(ABC):
    """Encodes an Arrow array of texts to lists of token ids, caching each distinct piece's ids."""

    def __init__(self):
        self._memo = PieceCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = DictionaryEncodedPieces.cut(texts, self.starts_piece)
        packed, offsets = pieces.replaced(
            self._memo.look_up(pieces.distinct, self._packed_ids)
        )
        return list_array(packed.view(np.int32), offsets // 4)

    def starts_piece(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of bytes before which a text can be split without changing its token ids."""
        return find_split_boundaries(content)

    @abstractmethod
    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece."""

    def _packed_ids(self, piece: bytes) -> bytes:
        return array("i", self.encode(piece)).tobytes()


class HuggingFaceEncoder(PieceEncoder):
    """Encodes with a ``tokenizers`` definition, treating special token strings as plain text."""

    def __init__(self, definition: bytes):
        super().__init__()
        self._definition = definition
        self._splits_by_pattern = _splits_by_pattern(json.loads(definition))

    def starts_piece(self, content: np.ndarray) -> np.ndarray:
        return (
            find_split_boundaries(content)
            if self._splits_by_pattern
            else np.zeros(len(content), bool)
        )

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if self._splits_by_pattern and text.removeprefix(" ").isalpha():
            # A single word needs no pre-tokenization, and the model alone is over twice as fast.
            byte_level_text, _ = codecs.charmap_decode(
                piece, "strict", _BYTE_TO_UNICODE
            )
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = load_tokenizer(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer with no truncation or padding, single-threaded since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def _splits_by_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
