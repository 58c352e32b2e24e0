"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

import string
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.factorisation import SparseRows
from scoreloom.llm.pieces import DictionaryEncodedPieces, byte_lookup_table

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 12

_WHITESPACE_BYTES = byte_lookup_table(string.whitespace.encode())
_WORD_STRIP_CHARS = (string.whitespace + string.punctuation).encode()
_BYTE_CLASSES = np.array(
    [
        byte_lookup_table(string.ascii_uppercase.encode()),
        byte_lookup_table(string.digits.encode()),
        byte_lookup_table(b".,"),
        byte_lookup_table(b"!?"),
        byte_lookup_table(b"|"),
        byte_lookup_table(string.punctuation.encode().translate(None, b".,!?|")),
        byte_lookup_table(bytes(range(0xC0, 0x100))),
    ],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
# Each statistic is a ratio from 0 to 1. Its square root is encoded as a value and as a one-hot bin.
_NUM_BINS = 12

_METADATA_OFFSET = WORD_BUCKETS
_STATISTICS_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_BIAS_INDEX = _STATISTICS_OFFSET + _NUM_STATISTICS * (1 + _NUM_BINS)
NUM_FEATURES = _BIAS_INDEX + 1


def extract_document_features(texts: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
    """Build one sparse feature row from each text and its list of hashed metadata values."""
    n_docs = len(texts)
    pieces = DictionaryEncodedPieces.cut(texts, _word_start_mask)
    words = (piece.strip(_WORD_STRIP_CHARS).lower() for piece in pieces.distinct)
    buckets = np.fromiter(map(crc32, words), np.int64) % WORD_BUCKETS
    word_keys = pieces.owners * WORD_BUCKETS + buckets[pieces.index]
    keys, counts = np.unique(word_keys, return_counts=True)
    doc_indices = keys // WORD_BUCKETS
    n_words = np.maximum(np.diff(pieces.bounds), 1)

    max_word_count = np.zeros(n_docs, int)
    np.maximum.at(max_word_count, doc_indices, counts)
    adjacent_repeat_docs = word_keys[1:][np.diff(word_keys) == 0] // WORD_BUCKETS
    word_counts = [
        max_word_count,
        *(
            np.bincount(idx, minlength=n_docs)
            for idx in (doc_indices, adjacent_repeat_docs)
        ),
    ]
    layout_ratios = list(
        map(_layout_ratios, texts.cast(pa.large_binary()).to_pylist(), n_words)
    )
    sqrt_ratios = np.sqrt(np.column_stack([layout_ratios, *(word_counts / n_words)]))

    stat_indices = _STATISTICS_OFFSET + np.arange(_NUM_STATISTICS) * (1 + _NUM_BINS)
    bin_indices = (
        stat_indices
        + 1
        + np.minimum(sqrt_ratios * _NUM_BINS, _NUM_BINS - 1).astype(int)
    )
    row_indices = np.arange(n_docs)[:, None]
    metadata_indices = (
        _METADATA_OFFSET + metadata_hashes.flatten().to_numpy() % METADATA_BUCKETS
    )
    return _assemble_sparse_rows(
        (doc_indices, keys % WORD_BUCKETS, np.sqrt(counts / n_words[doc_indices])),
        (pc.list_parent_indices(metadata_hashes).to_numpy(), metadata_indices, 1),
        (row_indices, stat_indices, sqrt_ratios),
        (row_indices, bin_indices, _NUM_STATISTICS**-0.5),
        (row_indices, _BIAS_INDEX, 1),
    )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    is_whitespace = _WHITESPACE_BYTES.take(content)
    return ~is_whitespace & np.roll(is_whitespace, 1)


def _layout_ratios(text: bytes, n_words: int) -> list[float]:
    n_bytes = max(len(text), 1)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n")))) or [b""]
    return [
        *_BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        n_words / n_bytes,
        1 / n_words,
        len(lines) / n_words,
        1 - len(set(lines)) / len(lines),
        sum(len(line) for line in lines if not line.endswith((b".", b"?", b"!", b'"')))
        / n_bytes,
    ]


def _assemble_sparse_rows(*groups: tuple) -> SparseRows:
    """Combine (rows, features, values) triplets with broadcastable shapes into sparse rows."""
    flattened = [
        [part.ravel() for part in np.broadcast_arrays(*group)] for group in groups
    ]
    rows, features, values = map(np.concatenate, zip(*flattened))
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(rows.max() + 2))
    return SparseRows(features[order], values[order].astype(np.float32), offsets)
