"""Normalize chat records with different layouts into a canonical list of turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It
selects a :class:`ChatLayout`, which defines how to extract the turns. To support a new record
format, declare another layout. Use :func:`profile_layouts` to see which formats a dataset has.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from dialstar.functions.columns import ColumnLike, to_column
from dialstar.llm.corpus import let, null_to_empty, with_struct_fields

# Maximum nesting depth used for layout detection. Deeper fields don't distinguish layouts.
PATH_DEPTH = 3

# Conversations are aggregated in parts that span at most this many turn numbers.
TURNS_PER_PART = 256

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """Extracts one turn from top-level fields joined by a blank line. System turns are optional."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        """Return the field paths this extractor reads."""
        return set(self.fields)

    def read(self, record: Column) -> Column:
        """Return the turn as a single-element array, or an empty array for an empty system turn."""
        texts = (
            nullif(_get_string_field(record, name), lit("")) for name in self.fields
        )
        turns = F.array(_turn_struct(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.role == "system"
            else turns
        )


@dataclass(frozen=True)
class TurnList:
    """Extracts one turn per array element. ``role_names`` maps roles; unmapped roles are unchanged.

    If ``part_field`` is set, the text field is an array of parts whose texts are concatenated.
    """

    array: str
    role_field: str
    text_field: str
    part_field: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Return the field paths this extractor reads."""
        role, text = (
            f"{self.array}[].{name}" for name in (self.role_field, self.text_field)
        )
        return {
            self.array,
            role,
            text,
            f"{text}[].{self.part_field}" if self.part_field else text,
        }

    def read(self, record: Column) -> Column:
        """Return the record's turns as an array."""
        turns = transform(
            _get_array_field(record, self.array), lambda item: self._read_turn(item)
        )
        return coalesce(turns, F.array().cast(TURNS_TYPE))

    def _read_turn(self, item: Column) -> Column:
        role = _get_string_field(item, self.role_field)
        text = _get_string_field(item, self.text_field)
        if self.part_field:
            parts = _get_array_field(item, self.text_field)
            texts = transform(
                parts, lambda part: _get_string_field(part, self.part_field)
            )
            text = coalesce(array_join(texts, ""), text)
        mapped_roles = (
            when(role == source, target) for source, target in self.role_names.items()
        )
        return _turn_struct(coalesce(*mapped_roles, role), text)


@dataclass(frozen=True)
class ChatLayout:
    """A record format defined by ``required`` paths. Other paths read by ``turns`` are optional."""

    name: str
    required: tuple[str, ...]
    turns: tuple[Turn | TurnList, ...]

    def paths(self) -> set[str]:
        """Return all required and optional field paths."""
        return set(self.required).union(
            *(extractor.paths() for extractor in self.turns)
        )

    def variants(self) -> Iterator[set[str]]:
        """Yield the required paths combined with each subset of the optional paths."""
        optional = sorted(self.paths() - set(self.required))
        for count in range(len(optional) + 1):
            yield from (
                {*self.required, *subset} for subset in combinations(optional, count)
            )


_SYSTEM_TURN = Turn("system", ("system",))


def _prompt_response_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> ChatLayout:
    turns = (
        _SYSTEM_TURN,
        Turn("user", prompt_fields),
        Turn("assistant", (response_field,)),
    )
    return ChatLayout(name, (prompt_fields[0], response_field), turns)


_SHAREGPT_TURNS = TurnList(
    "conversations", "from", "value", role_names={"human": "user", "gpt": "assistant"}
)

LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages",),
        (_SYSTEM_TURN, TurnList("messages", "role", "content")),
    ),
    ChatLayout(
        "message_parts",
        ("messages", "messages[].content", "messages[].content[].text"),
        (_SYSTEM_TURN, TurnList("messages", "role", "content", part_field="text")),
    ),
    ChatLayout("speakers", ("conversations",), (_SYSTEM_TURN, _SHAREGPT_TURNS)),
    _prompt_response_layout("instruction", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_context", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def with_turns(
    df: DataFrame,
    record_col: ColumnLike = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Detect each record's layout and add ``fingerprint``, ``layout`` and ``turns`` columns.

    The fingerprint ignores fields that no layout declares, so metadata does not affect detection.
    Null roles and texts become empty strings. Records that are null, invalid JSON, or match no
    layout (e.g. they mix fields from two) get a null layout and turns. Each row is converted
    independently, without truncation. Other columns are kept unless they collide with a new one.

    ``record_col`` holds a variant or JSON string; for typed columns, pass
    ``F.to_json(F.struct("*"))``. Texts over 20 million characters require a variant.
    """
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    # If two layouts match the same paths, the earlier one takes precedence.
    layout_by_fingerprint = {
        hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest(): layout.name
        for layout in reversed(layouts)
        for paths in layout.variants()
    }
    layout_map = create_map(
        *map(lit, chain.from_iterable(layout_by_fingerprint.items()))
    )

    def normalize_record(parsed: Column) -> Column:
        def build_result(fingerprint: Column) -> Column:
            layout_name = try_element_at(layout_map, fingerprint)
            turns = let(layout_name, lambda name: _extract_turns(parsed, name, layouts))
            fields = {"fingerprint": fingerprint, "layout": layout_name, "turns": turns}
            return struct(*(value.alias(key) for key, value in fields.items()))

        matched_paths = array_intersect(lit(known_paths), field_paths(parsed))
        return let(sha2(array_join(matched_paths, "\n"), 256), build_result)

    return with_struct_fields(df, let(_as_variant(df, record_col), normalize_record))


def profile_layouts(
    df: DataFrame,
    record_col: ColumnLike = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Count ``records`` by their set of field ``paths`` and detected ``layout``."""
    normalized_df = with_turns(
        df.select(to_column(record_col).alias("record")), layouts=layouts
    )
    paths = sort_array(let(_as_variant(normalized_df, "record"), field_paths))
    return normalized_df.groupBy(paths.alias("paths"), "layout").agg(
        F.count("*").alias("records")
    )


def field_paths(
    value: Column, depth: int = PATH_DEPTH, parent: Column | None = None
) -> Column:
    """Return the distinct field paths in a variant, regardless of their values."""

    def get_entry_paths(entry: Column, prefix: Column) -> Column:
        path = concat(prefix, entry["key"])
        nested_paths = (
            [field_paths(entry["value"], depth - 1, path)] if depth > 1 else []
        )
        return concat(F.array(path), *nested_paths)

    def get_object_paths(item: Column, prefix: Column) -> Column:
        entries = map_entries(try_variant_get(item, "$", "map<string, variant>"))
        paths = flatten(
            transform(entries, lambda entry: get_entry_paths(entry, prefix))
        )
        return coalesce(paths, F.array().cast("array<string>"))

    if parent is None:
        return array_distinct(get_object_paths(value, lit("")))
    items = try_variant_get(value, "$", "array<variant>")
    item_paths = transform(
        items, lambda item: get_object_paths(item, concat(parent, lit("[].")))
    )
    return coalesce(
        flatten(item_paths), get_object_paths(value, concat(parent, lit(".")))
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into ``messages`` by ``conv_id`` and ``part``.

    Long conversations are split into parts so they need not fit in one task or row; concatenate
    formatted parts in ``part`` order. Null roles and texts become empty strings. Rows that tie on
    ``turn`` are all kept, ordered by role and text. Rows with a null ``turn`` sort last.
    """
    entry = struct(
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("content"),
    )
    messages = transform(
        sort_array(collect_list(entry)), lambda row: row.dropFields("turn")
    )
    return df.groupBy("conv_id", turn_part_index("turn").alias("part")).agg(
        messages.alias("messages")
    )


def turn_part_index(turn: ColumnLike) -> Column:
    """Return the index of the conversation part that contains a turn number."""
    return coalesce(floor(to_column(turn) / TURNS_PER_PART), lit(2**63 - 1))


def _as_variant(df: DataFrame, record_col: ColumnLike) -> Column:
    is_variant = df.select(record_col).dtypes[0][1] == "variant"
    return (
        to_column(record_col) if is_variant else try_parse_json(to_column(record_col))
    )


def _extract_turns(
    record: Column, layout_name: Column, layouts: Sequence[ChatLayout]
) -> Column:
    def read_turns(layout: ChatLayout) -> Column:
        return concat(*(extractor.read(record) for extractor in layout.turns))

    return coalesce(
        *(when(layout_name == layout.name, read_turns(layout)) for layout in layouts)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(null_to_empty(role).alias("role"), null_to_empty(text).alias("text"))


def _get_string_field(value: Column, name: str) -> Column:
    return try_variant_get(value, f"$['{name}']", "string")


def _get_array_field(value: Column, name: str) -> Column:
    return try_variant_get(value, f"$['{name}']", "array<variant>")
