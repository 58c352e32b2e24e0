"""Split texts into dictionary-encoded, word-sized pieces so Python processes each only once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    """Append ``suffix`` to each text."""
    return pc.binary_join_element_wise(
        texts, pa.scalar(suffix, texts.type), pa.scalar("", texts.type)
    )


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, with the total size as the last entry."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the bytes between consecutive offsets as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the values between consecutive offsets as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_into_words(texts: pa.Array) -> pa.Array:
    """Split each text into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    non_empty = np.flatnonzero(pc.binary_length(parts.values).to_numpy())
    return list_array(
        parts.values.take(non_empty),
        np.searchsorted(non_empty, parts.offsets.to_numpy()),
    )


@dataclass(frozen=True)
class DictionaryEncodedPieces:
    """A batch of texts stored as indices into a dictionary of distinct pieces.

    Text ``t`` concatenates ``distinct[i]`` for each ``i`` in ``index[bounds[t]:bounds[t + 1]]``.
    """

    distinct: list
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, start_mask_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Self:
        """Split into ``bytes`` pieces before each text and each byte flagged by ``start_mask_fn``."""
        data, text_offsets = to_utf8_buffer(texts)
        start_mask = np.append(start_mask_fn(data), True)
        start_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(start_mask)
        encoded = binary_array(data, piece_offsets).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(piece_offsets, text_offsets),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each piece occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct piece, over the pieces of each text."""
        return np.bincount(
            self.owners, values[self.index], len(self.bounds) - 1
        ).astype(float)

    def replaced(self, replacements: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Replace each distinct piece and return the texts in :func:`to_utf8_buffer` format."""
        data, offsets = to_utf8_buffer(
            pa.array(replacements, pa.large_binary()).take(self.index)
        )
        return data, offsets[self.bounds]


class PieceCache:
    """A bounded cache of computed results for short pieces."""

    def __init__(self, capacity: int = 500_000, longest: int = 48):
        self._capacity = capacity
        self._longest = longest
        self._known: dict = {}

    def look_up(self, pieces: list, compute_fn: Callable) -> list:
        """Return the result for each piece, calling ``compute_fn`` on cache misses."""
        if len(self._known) > self._capacity:
            # Frequent pieces tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), self._capacity * 3 // 4))
        results = list(map(self._known.get, pieces))
        for idx in [idx for idx, result in enumerate(results) if result is None]:
            piece = pieces[idx]
            results[idx] = compute_fn(piece)
            if len(piece) <= self._longest:
                self._known[piece] = results[idx]
        return results
