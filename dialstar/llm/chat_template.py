"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from dialstar.functions.columns import ColumnLike, to_column
from dialstar.llm.chat_layouts import LAYOUTS, ChatLayout, with_turns
from dialstar.llm.corpus import let, with_struct_fields

_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``turn_start``, role, ``text_start``, text, and ``turn_end``.

    To prevent turn injection, a marker or ``reserved`` string inside a role or text is escaped with
    a backslash after its first character: ``</s>`` becomes ``<\/s>``. Already escaped strings get
    one more backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<|start|>"
    text_start: str = "<|message|>"
    turn_end: str = "<|end|>"
    # Control strings of other common templates, which a tokenizer may also treat as special.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for outer, inner in product(self.control_strings, repeat=2):
            suffixes = (outer[offset:] for offset in range(1, len(outer)))
            if any(
                suffix.startswith(inner) or inner.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(f"{inner!r} can begin inside {outer!r}.")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All strings that must be escaped inside a role or text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return regexp_replace(text, self._control_start() + r"\\", "$1")

    def render(self, turns: ColumnLike) -> Column:
        """Render turns as a struct of ``formatted`` text and ``loss_spans``.

        Each span covers the text of one turn whose role is in ``trained_roles``. Spans use
        zero-based character offsets.
        """
        turn_start, text_start, turn_end = map(lit, self.control_strings[:3])

        def build_segment(turn: Column) -> Column:
            return struct(
                concat(turn_start, self.escape(turn["role"]), text_start).alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.trained_roles).alias("is_trained"),
            )

        def accumulate_spans(acc: Column, segment: Column) -> Column:
            start = acc["at"] + F.length(segment["head"])
            length = F.length(segment["body"])
            span = struct(start.alias("start"), length.alias("length"))
            spans = when(segment["is_trained"], array_append(acc["spans"], span))
            return _span_accumulator(
                start + length + len(self.turn_end), spans.otherwise(acc["spans"])
            )

        def render_segments(segments: Column) -> Column:
            texts = transform(
                segments, lambda s: concat(s["head"], s["body"], turn_end)
            )
            final_acc = aggregate(
                segments,
                _span_accumulator(lit(0), array().cast(_SPANS_TYPE)),
                accumulate_spans,
            )
            return struct(
                array_join(texts, "").alias("formatted"),
                final_acc["spans"].alias("loss_spans"),
            )

        return let(transform(turns, build_segment), render_segments)

    def parse(self, formatted: ColumnLike) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered: Column) -> Column:
            role_and_text = substr(rendered, lit(len(self.turn_start) + 1))
            return let(
                split(role_and_text, re.escape(self.text_start)),
                lambda parts: struct(
                    self.unescape(parts[0]).alias("role"),
                    self.unescape(parts[1]).alias("text"),
                ),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, formatted: ColumnLike, spans: ColumnLike) -> Column:
        """Extract and unescape the text in the loss spans, concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                to_column(formatted).substr(span["start"] + 1, span["length"])
            )

        return array_join(transform(spans, extract_span), "")

    def _control_start(self) -> str:
        """Build a regex matching the first character of any control string, escaped or not."""
        suffixes_by_char = defaultdict(list)
        for control in self.control_strings:
            suffixes_by_char[re.escape(control[0])].append(re.escape(control[1:]))
        patterns = (
            rf"{char}(?=\\*+(?:{'|'.join(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )
        return f"({'|'.join(patterns)})"


def format_chats(
    df: DataFrame,
    record_col: ColumnLike = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Normalize JSON records with :func:`with_turns`, then add ``formatted`` and ``loss_spans``.

    Both are null if the record matches no layout, and empty if it has no turns. An empty text from
    a trained role gets a zero-length span. Empty input gives empty output; duplicate rows are kept.
    """
    return with_struct_fields(
        with_turns(df, record_col, layouts), template.render("turns")
    )


def _span_accumulator(offset: Column, spans: Column) -> Column:
    return struct(offset.alias("at"), spans.alias("spans"))
