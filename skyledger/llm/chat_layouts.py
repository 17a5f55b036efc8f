"""Normalise JSON or typed chat records to canonical turns using DataFrame functions.

Each record's nested field paths are hashed into a schema fingerprint, which selects the layout that
maps its fields to turns. Supporting a new source only requires a new ``Layout`` instance.

Paths use the form ``request.prompt`` for an object field and ``messages[].role`` for a field of
the objects in an array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from skyledger.operators.relational import with_columns_evaluated_once

_TURNS_SCHEMA = "array<struct<role string, text string>>"
_MAX_JSON_STRING_LENGTH = 20_000_000


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. Array paths concatenate their items or accept a plain string."""
    head, _, rest = path.partition("[].")
    plain_text = F.try_variant_get(value, f"$.{head}", "string")
    if not rest:
        return plain_text
    items = F.try_variant_get(value, f"$.{head}", "array<variant>")
    texts = F.transform(items, lambda item: _extract_text(item, rest))
    return F.coalesce(F.array_join(texts, ""), plain_text)


def _make_turn(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(column, F.lit("")) for column in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(map_col.cast("map<string, string>"), key)


@dataclass(frozen=True)
class FieldsSource:
    """Builds one ``role`` turn by joining the non-empty strings at ``paths`` with blank lines."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a parsed record."""
        texts = [
            F.nullif(_extract_text(record, path), F.lit("")) for path in self.paths
        ]
        turns = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class MessagesSource:
    """Builds a turn from each object in the ``items`` array, or the record if ``items`` is None."""

    items: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths read by this source."""
        prefix = f"{self.items}[]." if self.items else ""
        return prefix + self.role, prefix + self.text

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a parsed record."""

        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            text = _extract_text(message, self.text)
            return _make_turn(F.coalesce(_lookup(self.role_names, role), role), text)

        if self.items is None:
            return F.array(to_turn(record))
        return F.transform(
            F.try_variant_get(record, f"$.{self.items}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by its ordered turn sources and optional field paths."""

    name: str
    sources: tuple[FieldsSource | MessagesSource, ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[frozenset[str]]:
        """Return every valid set of field paths for this layout, including parent paths."""
        paths = {path for source in self.sources for path in source.paths}
        return [
            frozenset(
                chain.from_iterable(
                    map(_path_prefixes, paths.difference(omitted_paths))
                )
            )
            for count in range(len(self.optional) + 1)
            for omitted_paths in combinations(self.optional, count)
        ]


def _path_prefixes(path: str) -> list[str]:
    segments = path.split(".")
    return [
        ".".join(segments[: index + 1]).removesuffix("[]")
        for index in range(len(segments))
    ]


_SYSTEM_SOURCE = FieldsSource("system", ("system",), skip_if_empty=True)
_SHAREGPT_SOURCE = MessagesSource(
    "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
)


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    sources = (
        _SYSTEM_SOURCE,
        FieldsSource("user", prompt_paths),
        FieldsSource("assistant", (response_path,)),
    )
    return Layout(name, sources, optional=("system", *prompt_paths[1:]))


LAYOUTS = (
    Layout("turn", (MessagesSource(None, "role", "text"),)),
    Layout(
        "messages",
        (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content")),
        ("system",),
    ),
    Layout(
        "message_parts",
        (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content[].text")),
        ("system",),
    ),
    Layout("speakers", (_SYSTEM_SOURCE, _SHAREGPT_SOURCE), ("system",)),
    _prompt_response_layout("completion", ("prompt",), "completion"),
    _prompt_response_layout("response", ("prompt",), "response"),
    _prompt_response_layout("question", ("question", "context"), "answer"),
    _prompt_response_layout("instruction", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("request", ("request.prompt",), "response.text"),
)


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant's field paths up to ``depth`` levels, or an empty array for non-objects."""
    empty_array = F.array().cast("array<string>")

    def get_entry_paths(entry: Column) -> Column:
        path = entry["key"] if prefix is None else F.concat(prefix, entry["key"])
        if depth == 1:
            return F.array(path)
        object_paths = field_paths(
            entry["value"], depth - 1, F.concat(path, F.lit("."))
        )
        array_paths = F.transform(
            entry["value"].try_cast("array<variant>"),
            lambda item: field_paths(item, depth - 1, F.concat(path, F.lit("[]."))),
        )
        return F.concat(
            F.array(path), object_paths, F.coalesce(F.flatten(array_paths), empty_array)
        )

    entries = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(
        F.array_distinct(F.flatten(F.transform(entries, get_entry_paths))), empty_array
    )


def _layouts_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for layout in layouts:
        for shape in layout.shapes():
            fingerprint = hashlib.sha256("\n".join(sorted(shape)).encode()).hexdigest()[
                :16
            ]
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and {names[fingerprint]} have the same fields"
                )
    return names


def _parse_record(records: DataFrame, must_parse: Column) -> Column:
    """Convert ``record`` to a variant. Unparseable JSON raises if ``must_parse``, else is null."""
    data_type = records.select("record").schema[0].dataType
    if isinstance(data_type, VariantType):
        return F.col("record")
    if isinstance(data_type, StructType):
        return F.to_variant_object("record")
    error_template = (
        "a JSON record of conversation %s is malformed or too long to parse"
    )
    parse_error = F.raise_error(F.format_string(error_template, "conv_id"))
    return F.coalesce(F.try_parse_json("record"), F.when(must_parse, parse_error))


def classify_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect each record's layout and extract its turns.

    ``records`` must have ``conv_id``, ``position`` (within the conversation) and ``record`` (a JSON
    string, struct or variant); other columns are ignored. The output has ``conv_id``, ``position``,
    ``paths``, ``fingerprint``, ``layout`` and ``turns``. The fingerprint only includes paths used
    by at least one layout, so field order and extra fields do not affect it.

    ``layout`` and ``turns`` are null for null records, invalid JSON and unknown layouts; ``paths``
    shows the fields a new layout would need to read. They are also null for JSON containing a
    string over 20 million characters, which Spark's parser rejects. Structs and variants bypass
    that parser.
    """
    known_paths = sorted(
        {path for layout in layouts for shape in layout.shapes() for path in shape}
    )
    depth = max(path.count(".") for path in known_paths) + 1
    fingerprint_input = F.array_join(
        F.array_intersect(F.lit(known_paths), "paths"), "\n"
    )
    value = F.col("value")
    layout_name = F.col("layout")
    turn_exprs = [
        F.when(
            layout_name == layout.name,
            F.concat(*[source.turns(value) for source in layout.sources]),
        )
        for layout in layouts
    ]
    record = _parse_record(records, must_parse=F.lit(False))
    parsed_df = records.select("conv_id", "position", record.alias("value"))
    classified_df = (
        with_columns_evaluated_once(parsed_df, paths=field_paths(value, depth))
        .withColumn("fingerprint", F.sha2(fingerprint_input, 256).substr(1, 16))
        .withColumn(
            "layout", _lookup(_layouts_by_fingerprint(layouts), F.col("fingerprint"))
        )
    )
    return with_columns_evaluated_once(
        classified_df, turns=F.coalesce(*turn_exprs).cast(_TURNS_SCHEMA)
    ).drop("value")


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn.

    The output has ``conv_id``, ``position``, ``place`` (the turn's index within its record),
    ``role`` and ``text``. Null roles and texts become empty strings, and records are not
    deduplicated. Records with no matching layout are dropped; use ``classify_records`` to find them.

    JSON that exceeds the parser's size limit raises an error to avoid silently losing turns. Pass
    such records as structs or variants instead.
    """
    record = _parse_record(
        records, must_parse=F.octet_length("record") > _MAX_JSON_STRING_LENGTH
    )
    turns = classify_records(records.withColumn("record", record), layouts).select(
        "conv_id", "position", F.posexplode("turns").alias("place", "turn")
    )
    return turns.select("conv_id", "position", "place", "turn.*")
