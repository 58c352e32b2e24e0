"""Token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are assigned codes by descending frequency, and each code is split into bytes. Level 0 holds the
lowest byte of every code, level 1 the next byte of those that need one, and so on. Each level's
bitmap marks the codes that continue, and the number of set bits before a code's bit (its rank) is
its index in the next level. A rank directory stores that count for every 512th bit, so random
access to any token takes only a few small reads.

A file consists of ``MAGIC``, the four-byte size of a JSON header, the header, and the sections. The
header gives each section's NumPy dtype, offset from the end of the header, and number of entries.
"""

import json
from itertools import count

import numpy as np
import pyarrow as pa

MAGIC = b"DAC1"
_RANK_BLOCK_BITS = 512


def encode_levels(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Encode token ids into file sections, keyed by section name."""
    frequency = np.bincount(ids)
    symbols = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    id_to_code = np.zeros(len(frequency), np.uint32)
    id_to_code[symbols] = np.arange(len(symbols))
    sections = {"symbols": symbols.astype("<u4")}
    remaining = id_to_code[ids]
    for level in count():
        sections[f"chunks{level}"] = remaining.astype(np.uint8)
        has_next_byte = remaining > 0xFF
        if not has_next_byte.any():
            return sections
        bitmap = np.packbits(has_next_byte, bitorder="little")
        popcounts = np.bitwise_count(bitmap)
        sections[f"bitmap{level}"] = bitmap
        sections[f"ranks{level}"] = (np.cumsum(popcounts) - popcounts)[
            :: _RANK_BLOCK_BITS // 8
        ].astype("<u4")
        remaining = remaining.compress(has_next_byte) >> 8


def write_sections(stream: pa.NativeFile, sections: dict[str, np.ndarray]) -> None:
    """Write a complete file: magic bytes, header size, header and sections."""
    layout, offset = {}, 0
    for name, values in sections.items():
        layout[name] = [values.dtype.str, offset, len(values)]
        offset += values.nbytes
    header = json.dumps(layout).encode()
    stream.write(MAGIC + len(header).to_bytes(4, "little") + header)
    for values in sections.values():
        stream.write(values.tobytes())


class CodeFileReader:
    """Random-access reader for an open file that fetches only the bytes each request needs."""

    def __init__(self, file: pa.NativeFile):
        preamble = file.read_at(len(MAGIC) + 4, 0)
        if not preamble.startswith(MAGIC):
            raise ValueError("This is not a file of directly addressable codes.")
        header_size = int.from_bytes(preamble[len(MAGIC) :], "little")
        self._file = file
        self._layout = json.loads(file.read_at(header_size, len(preamble)))
        self._body = len(preamble) + header_size

    def __len__(self) -> int:
        return self._layout["chunks0"][2]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"Positions {start} to {end} are not among {len(self)} tokens."
            )
        if start == end:
            return np.empty(0, "<u4")
        codes = self._numbers(0, start, end)
        min_code = int(codes.min())
        return self.section("symbols", min_code, int(codes.max()) + 1).take(
            codes - min_code
        )

    def section(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        """Read entries ``[start, end)`` of a section, or the whole section by default."""
        dtype, offset, num_entries = self._layout[name]
        item_size = np.dtype(dtype).itemsize
        num_bytes = ((num_entries if end is None else end) - start) * item_size
        content = self._file.read_at(num_bytes, self._body + offset + start * item_size)
        if len(content) != num_bytes:
            raise ValueError(f"The file ends inside its section {name}.")
        return np.frombuffer(content, dtype)

    def _numbers(self, level: int, start: int, end: int) -> np.ndarray:
        codes = self.section(f"chunks{level}", start, end).astype(np.uint32)
        if f"bitmap{level}" not in self._layout:
            return codes
        block, bit_offset = divmod(start, _RANK_BLOCK_BITS)
        bitmap = self.section(
            f"bitmap{level}", block * _RANK_BLOCK_BITS // 8, (end + 7) // 8
        )
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        continued_indices = np.flatnonzero(bits[bit_offset : bit_offset + end - start])
        if len(continued_indices):
            rank = int(
                self.section(f"ranks{level}", block, block + 1)[0]
                + bits[:bit_offset].sum()
            )
            codes[continued_indices] |= (
                self._numbers(level + 1, rank, rank + len(continued_indices)) << 8
            )
        return codes
