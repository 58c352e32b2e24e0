"""Tokenize texts that contain special tokens and compute the byte offsets of each token."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from scoreloom.llm.tasks import iter_text_slices
from scoreloom.llm.vocabulary import HuggingFaceEncoder, load_tokenizer

# A text's token ids, with each token's start and end offset in UTF-8 bytes.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class SpanEncoder(HuggingFaceEncoder):
    """Encodes each special token, such as ``<|im_end|>``, as one id. ``<|`` must not occur elsewhere.

    Special tokens missing from the vocabulary are appended to it. A byte-level vocabulary maps each
    byte to one character, so offsets can be derived from the ids and each distinct word is encoded
    only once. Other tokenizers fall back to the offsets they report.
    """

    def __init__(self, definition: bytes, special_tokens: Sequence[str]):
        super().__init__(definition)
        self.marked_tokenizer = load_tokenizer(definition)
        self.marked_tokenizer.add_special_tokens(list(special_tokens))
        vocab = self.marked_tokenizer.get_vocab()
        self._marker_ids = {token.encode(): [vocab[token]] for token in special_tokens}
        self._widths = np.zeros(max(vocab.values()) + 1, np.int64)
        self._widths[list(vocab.values())] = list(map(len, vocab))

    def spans(self, texts: Sequence[str]) -> Iterator[Spans]:
        """Yield the token ids and byte offsets of each text, without truncation."""
        if not self._splits_by_pattern:
            yield from map(self._reported_spans, texts)
            return
        encoded = (
            ids
            for text_slice in iter_text_slices(pa.array(texts))
            for ids in self(text_slice)
        )
        for text, ids in zip(texts, encoded):
            ids = ids.values.to_numpy()
            widths = self._widths[ids]
            ends = np.cumsum(widths)
            # The widths do not sum to the text's byte length if a byte is out of vocabulary.
            is_covered = widths.sum() == len(text.encode())
            yield (
                (ids, ends - widths, ends) if is_covered else self._reported_spans(text)
            )

    def starts_piece(self, content: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero((content[:-1] == ord("<")) & (content[1:] == ord("|")))
        closing_brackets = np.flatnonzero(content == ord(">"))
        ends = closing_brackets[np.searchsorted(closing_brackets, starts)] + 1
        deltas = np.zeros(len(content) + 1, np.int8)
        deltas[starts] += 1
        deltas[ends] -= 1
        # Mask special tokens as whitespace to avoid splits inside them or in preceding whitespace.
        masked = np.where(np.cumsum(deltas[:-1], dtype=np.int8), ord("\t"), content)
        is_boundary = np.append(super().starts_piece(masked), False)
        is_boundary[starts] = is_boundary[ends] = True
        return is_boundary[:-1]

    def encode(self, piece: bytes) -> list[int]:
        return self._marker_ids.get(piece) or super().encode(piece)

    def _reported_spans(self, text: str) -> Spans:
        encoding = self.marked_tokenizer.encode(text, add_special_tokens=False)
        char_to_byte = np.flatnonzero(
            np.frombuffer(f"{text} ".encode(), np.uint8) & 0xC0 != 0x80
        )
        starts, ends = char_to_byte[np.array(encoding.offsets, int).reshape(-1, 2).T]
        return np.array(encoding.ids, np.int32), starts, ends
