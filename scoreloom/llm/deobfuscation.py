"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy channel model.

Each character of an obfuscated span has several candidate outputs: itself, a lookalike letter, a
word break, or nothing. Together they form a lattice. The Viterbi algorithm finds the lowest-cost
path under the channel model and a character language model trained on the corpus itself.
"""

import math
import re
import string
import unicodedata
from dataclasses import replace
from functools import lru_cache
from itertools import filterfalse
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from scoreloom.llm.character_grams import ngram_bucket, count_ngrams
from scoreloom.llm.pieces import (
    PieceCache,
    DictionaryEncodedPieces,
    byte_lookup_table,
    append_suffix,
)
from scoreloom.llm.tasks import make_text_udf

NGRAM_ORDER = 4

# The letters that digits and symbols stand for in leetspeak.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel model costs, in nats.
SUBSTITUTION_COST = 1.0
WORD_BREAK_COST = 1.0
UNUSUAL_SEPARATOR_COST = 3.5
ELONGATION_COST = 2.0
DOUBLING_COST = 6.0
LITERAL_DIGIT_COST = 9.0

# Weight of the lower-order estimate, as a pseudo-count.
_SMOOTHING = 4.0
_UNSEEN_PROBABILITY = 1e-4

_PUNCTUATION = string.whitespace + "\"'*,.:;!?#%&()<>[]{}«»“”„‘’…¡¿"
_LETTER_PATTERN = regex.compile(r"[\p{L}\p{M}]")
_DOUBLED_PATTERN = re.compile(r"(.)\1")
_ELONGATED_PATTERN = re.compile(r"(.)\1\1")
_NUMBER_PATTERN = re.compile(r"\d+")

_WHITESPACE_BYTES = byte_lookup_table(string.whitespace.encode())
_LETTER_LIKE_BYTES = byte_lookup_table(
    (string.ascii_letters + "".join(filter(str.isascii, LEETSPEAK))).encode()
    + bytes(range(0xC3, 0x100))
)

Candidates = tuple[tuple[str, float], ...]


class CharNgramModel:
    """A within-word character n-gram model, with each order smoothed towards the next lower one."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        # There are about as many n-grams of each order as there are characters.
        self._characters = float(counts.sum(dtype=np.float64)) / NGRAM_ORDER

    def advance(self, context: str, output: str) -> tuple[str, float]:
        """Return the context after emitting ``output``, and the cost of doing so in nats."""
        if not output or output == context == " " or output.isdigit():
            return context, 0.0
        probability = _UNSEEN_PROBABILITY
        for start in range(len(context), -1, -1):
            history = context[start:]
            history_count = self._count(history) if history else self._characters
            ngram_count = min(self._count(history + output), history_count)
            probability = (ngram_count + _SMOOTHING * probability) / (
                history_count + _SMOOTHING
            )
        return (
            " " if output == " " else (context + output)[1 - NGRAM_ORDER :]
        ), -math.log(probability)

    def _count(self, ngram: str) -> float:
        return self._counts.item(ngram_bucket(ngram))


class Deobfuscator:
    """Normalises texts to lowercase words with obfuscation and punctuation removed."""

    def __init__(self, model: CharNgramModel):
        self.model = model
        self._step = lru_cache(1 << 16)(model.advance)
        self._memo = PieceCache(capacity=100_000)

    def __reduce__(self) -> tuple:
        """Pickle only the model, not the caches."""
        return type(self), (self.model,)

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit the language model on every word in the corpus that shows no obfuscation."""
        return cls(
            CharNgramModel(
                count_ngrams(docs, _extract_plain_words, range(1, NGRAM_ORDER + 1))
            )
        )

    def restore(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``restored`` words, joined by single spaces, for each row.

        A text that is null or has no words gives an empty string.
        """
        restore_udf = make_text_udf(
            docs.sparkSession, self._restored_texts, pa.string()
        )
        return docs.select("doc_id", restore_udf("text").alias("restored"))

    def read(self, texts: pa.Array) -> DictionaryEncodedPieces:
        """Split the texts into phrases of restored words."""
        spans = _split_spans(texts)
        ambiguous = list(filterfalse(_is_unambiguous, spans.distinct))
        restored = dict(
            zip(ambiguous, self._memo.look_up(ambiguous, self._restore_span))
        )
        return replace(
            spans, distinct=[restored.get(span, span) for span in spans.distinct]
        )

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span, in time linear in its length."""
        # The best path into each context, as its cost and a (previous backpointer, output) pair.
        paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        step = self._step
        for arcs in build_lattice(span):
            next_paths: dict[str, tuple[float, tuple | None]] = {}
            for context, (cost, backpointer) in paths.items():
                for output, channel_cost in arcs:
                    next_context, model_cost = step(context, output)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (total_cost, (backpointer, output))
            paths = next_paths
        outputs, backpointer = [], paths[" "][1]
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return " ".join("".join(reversed(outputs)).split())

    def _restore_span(self, span: str) -> str:
        return (
            self.decode(span)
            if _LETTER_PATTERN.search(span)
            else " ".join(_NUMBER_PATTERN.findall(span))
        )

    def _restored_texts(self, texts: pa.Array) -> pa.Array:
        pieces = self.read(texts)
        phrases = np.array(pieces.distinct, object)[pieces.index]
        phrases_by_text = np.split(phrases, pieces.bounds[1:-1])
        return pa.array(
            [" ".join(filter(None, text)) for text in phrases_by_text], pa.string()
        )


def build_lattice(span: str) -> list[Candidates]:
    """Return the candidate outputs and channel costs for each character and the end of the span."""
    padded = f"  {span}  "
    arcs = []
    for far_left, left, character, right, far_right in zip(
        *(padded[offset:] for offset in range(5))
    ):
        repeats = (left == character) * (1 + (character in (far_left, right)))
        among_single_letters = not (far_left.isalpha() or far_right.isalpha())
        arcs.append(_char_candidates(character, repeats, among_single_letters))
    return [*arcs, ((" ", 0.0),)]


@lru_cache(1 << 12)
def _char_candidates(
    character: str, repeats: int, among_single_letters: bool
) -> Candidates:
    if _LETTER_PATTERN.match(character):
        candidates = [(character, 0.0)]
    elif character.isdigit():
        candidates = [(character, LITERAL_DIGIT_COST)]
    elif among_single_letters:
        candidates = [("", 0.0), (" ", UNUSUAL_SEPARATOR_COST)]
    else:
        candidates = [(" ", WORD_BREAK_COST), ("", UNUSUAL_SEPARATOR_COST)]
    candidates += [
        (letter, SUBSTITUTION_COST) for letter in LEETSPEAK.get(character, "")
    ]
    if repeats:
        candidates.append(("", DOUBLING_COST if repeats == 1 else ELONGATION_COST))
    return tuple(candidates)


def _is_unambiguous(span: str) -> bool:
    """Return whether the literal path is the only one through the span's lattice."""
    return span.isalpha() and not _DOUBLED_PATTERN.search(span)


def _is_plain_word(span: str) -> bool:
    """Return whether the span could be a normally spelled word.

    Doubled letters are allowed: a model trained without them would decode "good" as "god".
    """
    return span.isalpha() and not _ELONGATED_PATTERN.search(span)


def _extract_plain_words(texts: pa.Array) -> DictionaryEncodedPieces:
    spans = _split_spans(texts)
    return replace(
        spans,
        distinct=[span if _is_plain_word(span) else "" for span in spans.distinct],
    )


def _split_spans(texts: pa.Array) -> DictionaryEncodedPieces:
    # The newline keeps the end of one text from affecting the start of the next.
    raw = DictionaryEncodedPieces.cut(append_suffix(texts, "\n"), _span_start_mask)
    normalised = (unicodedata.normalize("NFKC", span.decode()) for span in raw.distinct)
    return replace(
        raw, distinct=[span.lower().strip(_PUNCTUATION) for span in normalised]
    )


def _span_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace, except within runs of three or more s p a c e d letters."""
    is_lead_byte = content & 0xC0 != 0x80
    lead_bytes = np.pad(content[is_lead_byte], 4)
    is_letter = _LETTER_LIKE_BYTES.take(lead_bytes)
    # A trailing exclamation mark is punctuation, although it may stand for a letter elsewhere.
    is_isolated = (
        is_letter
        & ~np.roll(is_letter, 1)
        & np.roll(~is_letter | (lead_bytes == ord("!")), -1)
    )
    is_gap = (
        (lead_bytes == ord(" ")) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    is_letter_spacing = is_gap & (np.roll(is_gap, 2) | np.roll(is_gap, -2))
    mask = np.zeros(len(content), bool)
    mask[is_lead_byte] = (_WHITESPACE_BYTES.take(lead_bytes) & ~is_letter_spacing)[4:-4]
    return mask
