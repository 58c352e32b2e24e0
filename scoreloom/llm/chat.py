"""Format conversations as training sequences, with a loss mask over assistant text only.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are special
tokens, so no token crosses a text boundary. Wherever a role or text contains ``<``, zero or more
backslashes and then ``|``, an extra backslash is inserted so it cannot be parsed as a marker.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import add, itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.llm.tasks import (
    rows_to_batches,
    readable,
    iter_rows,
    broadcast_with_code,
)
from scoreloom.llm.token_spans import SpanEncoder
from scoreloom.llm.vocabulary import read_vocabulary
from scoreloom.operators.ordering import OrderedRows

TURN_START = "<|im_start|>"
TEXT_START = "<|im_sep|>"
TURN_END = "<|im_end|>"

_MARKER_START_PATTERN = re.compile(r"<(?=\\*\|)")
_ESCAPE_PATTERN = r"(?<=<)\\(?=\\*\|)"
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_PARTS_PER_BATCH = 64
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)

Turn = tuple[str, str]
# A rendered conversation, its token ids and its loss mask.
EncodedConversation = tuple[str, np.ndarray, np.ndarray]


@dataclass
class ChatTemplate:
    """A ``tokenizers`` definition, and the roles whose text contributes to the loss."""

    tokenizer_definition: bytes
    trained_roles: Collection[str] = ("assistant",)

    @classmethod
    def from_file(cls, spark: SparkSession, tokenizer_path: str, **options) -> Self:
        """Load the tokenizer. Missing markers are assigned ids at the end of its vocabulary."""
        return cls(read_vocabulary(spark, tokenizer_path), **options)

    def format(self, turns: DataFrame, part_chars: int | None = None) -> DataFrame:
        """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

        The result has ``conv_id``, ``part``, ``formatted``, ``input_ids`` and ``loss_mask``. By
        default each conversation is rendered and encoded whole, as part 0. Set ``part_chars`` to
        split oversized ones: a turn then goes to part ``start_offset // part_chars``. Parts are
        assigned and encoded in parallel, and concatenate to exactly the unsplit result.

        Turns are sorted by ``turn`` (nulls first), then role and text. Turn numbers are used only
        for ordering. Duplicate rows become duplicate turns. A null role or text is treated as
        empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
        """
        text_columns = [readable(name).alias(name) for name in ("role", "text")]
        turns = turns.select(F.col("conv_id").cast("long"), "turn", *text_columns)
        part = F.lit(0)
        if part_chars is not None:
            turn_chars = (
                F.length("role")
                + F.length("text")
                + len(TURN_START + TEXT_START + TURN_END)
            )
            ordered_turns = OrderedRows.of(turns, ["conv_id"], _TURN_SORT_COLUMNS)
            turns = ordered_turns.before("start", F.sum, turn_chars).rows
            part = F.floor(F.zeroifnull("start") / part_chars)
        encode = partial(
            _format_parts, template=broadcast_with_code(turns.sparkSession, self)
        )
        return (
            turns.select("conv_id", part.alias("part"), *_TURN_SORT_COLUMNS)
            .repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", *_TURN_SORT_COLUMNS)
            .mapInArrow(encode, from_arrow_schema(_FORMATTED_SCHEMA))
        )

    def with_loss_texts(self, sequences: DataFrame) -> DataFrame:
        """Add ``loss_texts``: each run of tokens in the loss mask, decoded and unescaped."""
        template_broadcast = broadcast_with_code(sequences.sparkSession, self)

        def decode(ids: pa.Array, masks: pa.Array) -> pa.Array:
            runs = [
                template_broadcast.value.masked_runs(*row) for row in zip(ids, masks)
            ]
            return pa.array(runs, pa.list_(pa.string()))

        runs = F.arrow_udf(decode, "array<string>")("input_ids", "loss_mask")
        return sequences.withColumn("loss_texts", F.transform(runs, unescape))

    def encode(self, turns: Iterable[Turn]) -> EncodedConversation:
        """Render and tokenize the turns, marking tokens that overlap a trained role's text."""
        return next(self.encode_all([turns]))

    def encode_all(
        self, conversations: Iterable[Iterable[Turn]]
    ) -> Iterator[EncodedConversation]:
        """Encode a batch of conversations, faster than calling :meth:`encode` on each."""
        texts, turn_spans = zip(*map(self._render, conversations))
        for text, (starts, ends), tokens in zip(
            texts, turn_spans, self._encoder.spans(texts)
        ):
            ids, token_starts, token_ends = tokens
            # Spans are sorted, so only the first that ends after a token's start can overlap it.
            next_span = np.searchsorted(ends, token_starts, side="right")
            yield text, ids, np.array([*starts, np.inf])[next_span] < token_ends

    def masked_runs(self, ids: pa.ListScalar, mask: pa.ListScalar) -> list[str]:
        """Decode each run of tokens where the mask is true, without unescaping."""
        mask_values = mask.values.to_numpy(zero_copy_only=False)
        runs = np.split(
            ids.values.to_numpy(), np.flatnonzero(np.diff(mask_values, prepend=False))
        )
        return [
            self._encoder.marked_tokenizer.decode(run.tolist(), False)
            for run in runs[1::2]
        ]

    def _render(self, turns: Iterable[Turn]) -> tuple[str, tuple[list[int], list[int]]]:
        """Return the rendered conversation and the start and end byte offsets of trained texts."""
        rendered, starts, ends = bytearray(), [], []
        for role, text in turns:
            rendered += (TURN_START + escape_markers(role) + TEXT_START).encode()
            body = escape_markers(text).encode()
            if body and role in self.trained_roles:
                starts.append(len(rendered))
                ends.append(len(rendered) + len(body))
            rendered += body + TURN_END.encode()
        return rendered.decode(), (starts, ends)

    @cached_property
    def _encoder(self) -> SpanEncoder:
        return SpanEncoder(
            self.tokenizer_definition, [TURN_START, TEXT_START, TURN_END]
        )


def escape_markers(text: str) -> str:
    """Escape every character sequence that could start a marker."""
    return _MARKER_START_PATTERN.sub(r"<\\", text)


def unescape(text: Column) -> Column:
    """Undo :func:`escape_markers`."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, "")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a rendered conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT_START, 1), TURN_START, -1)
        text = F.substring_index(turn, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def _format_parts(batches: Iterator[pa.RecordBatch], template: Broadcast) -> Iterator:
    parts = (
        (key, list(map(itemgetter("role", "text"), turns)))
        for key, turns in groupby(iter_rows(batches), itemgetter("conv_id", "part"))
    )
    while chunk := dict(islice(parts, _PARTS_PER_BATCH)):
        encoded = template.value.encode_all(chunk.values())
        yield from rows_to_batches(map(add, chunk, encoded), _FORMATTED_SCHEMA)
