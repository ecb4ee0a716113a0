"""Normalize chat and instruction data of various layouts into canonical turns, using only Spark SQL.

A layout is detected by its schema fingerprint: a hash of the nested field paths, such as
`messages[].role`, that are both present in the record and read by the layout. Other fields are ignored.
The fingerprint selects a declarative mapping, and every mapping yields `(conv_id, turn, role, text)`.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, StructType

from linelytics.functions.sql import literal, is_in

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
# Common aliases for the canonical roles in message lists.
ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_TURNS_TYPE = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """A record format: its schema, the SQL expression that extracts its turns, and its optional top-level fields."""

    name: str
    schema: str
    turns: str
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> list[str]:
        return sorted(iter_field_paths(DataType.fromDDL(self.schema)))

    @property
    def fingerprints(self) -> list[str]:
        """The accepted schema fingerprints, one per subset of the optional fields."""
        subsets = (
            missing
            for size in range(len(self.optional) + 1)
            for missing in combinations(self.optional, size)
        )
        paths = set(self.paths)
        return [schema_fingerprint(paths.difference(missing)) for missing in subsets]


def message_list_expr(field: str, role_expr: str, text_expr: str) -> str:
    """Build the turns expression for a message array. `role_expr` and `text_expr` are SQL over one `message`."""
    when_clauses = " ".join(
        f"WHEN {literal(alias)} THEN {literal(name)}"
        for alias, name in ROLE_ALIASES.items()
    )
    canonical_role = (
        f"CASE lower({role_expr}) {when_clauses} ELSE lower({role_expr}) END"
    )
    return f"transform({field}, (message, turn) -> struct(turn, {canonical_role}, {text_expr}))"


def prompt_response_expr(prompt_fields: Sequence[str], response_field: str) -> str:
    """Build the turns expression for a prompt and its response, preceded by the `system` text if present."""
    prompt = ", ".join(f"nullif({field}, '')" for field in prompt_fields)
    turns = (
        (SYSTEM, "system"),
        (USER, f"concat_ws('\\n\\n', {prompt})"),
        (ASSISTANT, response_field),
    )
    messages = ", ".join(
        f"named_struct('role', '{role}', 'text', CAST({text} AS string))"
        for role, text in turns
    )
    filtered_messages = (
        f"filter(array({messages}), said -> said.role <> '{SYSTEM}' OR said.text <> '')"
    )
    return message_list_expr(filtered_messages, "message.role", "message.text")


def _build_prompt_response_layout(
    prompt_fields: Sequence[str], response_field: str
) -> Layout:
    schema = ", ".join(
        f"{field} string" for field in ("system", *prompt_fields, response_field)
    )
    name = f"{prompt_fields[0]}_{response_field}"
    return Layout(
        name,
        schema,
        prompt_response_expr(prompt_fields, response_field),
        ("system", *prompt_fields[1:]),
    )


# In priority order: if a record matches several layouts, the first one is used.
LAYOUTS = (
    Layout(
        "turn_rows",
        "turn bigint, role string, text string",
        "array(struct(turn, role, text))",
    ),
    Layout(
        "message_parts",
        "messages array<struct<role: string, content: array<struct<text: string>>>>",
        message_list_expr(
            "messages", "message.role", "array_join(message.content.text, '')"
        ),
    ),
    Layout(
        "messages",
        "messages array<struct<role: string, content: string>>",
        message_list_expr("messages", "message.role", "message.content"),
    ),
    Layout(
        "speakers",
        "conversations array<struct<`from`: string, value: string>>",
        message_list_expr("conversations", "message.`from`", "message.value"),
    ),
    _build_prompt_response_layout(["instruction", "input"], "output"),
    _build_prompt_response_layout(["instruction", "context"], "response"),
    _build_prompt_response_layout(["prompt"], "completion"),
    _build_prompt_response_layout(["prompt"], "response"),
    _build_prompt_response_layout(["question"], "answer"),
)


class UnknownLayoutError(ValueError):
    """Raised when a table's schema matches none of the layouts."""


def iter_field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the lowercased path of every leaf field in a nested type."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(
                field.dataType, f"{path}.{field.name.lower()}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def extract_turns_from_table(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Extract `(conv_id, layout, turn, role, text)` from a table with a `conv_id`, based on its schema fingerprint.

    Nulls are preserved and duplicate records produce duplicate turns. A null or empty message list
    produces no rows. An unrecognised schema raises `UnknownLayoutError`, even if the table is empty.
    A nested column that only shares its name with an optional field is ignored.
    """
    paths = set(iter_field_paths(records.schema))
    for layout in layouts:
        if schema_fingerprint(paths.intersection(layout.paths)) in layout.fingerprints:
            missing_cols = {
                field: lit(None).cast("string")
                for field in layout.optional
                if field not in paths
            }
            turns = f"inline(CAST({layout.turns} AS {_TURNS_TYPE}))"
            return records.withColumns(missing_cols).selectExpr(
                "conv_id", f"{literal(layout.name)} AS layout", turns
            )
    raise UnknownLayoutError(f"No layout fits the fields {', '.join(sorted(paths))}")


def extract_turns_from_json(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Extract `(conv_id, layout, turn, role, text)` from `(conv_id, record)`, detecting the layout per JSON record.

    A field counts as present if it is non-null anywhere in the record. A null, malformed or
    unrecognised record produces one row with a null `layout`, so that it can be reported.
    """
    parsed = records.selectExpr(
        "conv_id",
        *(
            f"from_json(record, {literal(layout.schema)}) AS `{layout.name}`"
            for layout in layouts
        ),
    )
    when_clauses = []
    for layout in layouts:
        present_paths = ", ".join(
            f"IF({_has_value(f'`{layout.name}`', path)}, {literal(path)}, NULL)"
            for path in layout.paths
        )
        is_match = is_in(
            f"sha2(concat_ws(',', {present_paths}), 256)", layout.fingerprints
        )
        turns = f"CAST({layout.turns} AS {_TURNS_TYPE})"
        for field in DataType.fromDDL(layout.schema).names:
            turns = (
                f"transform(array(`{layout.name}`.`{field}`), `{field}` -> {turns})[0]"
            )
        when_clauses.append(
            f"WHEN {is_match} THEN named_struct('layout', {literal(layout.name)}, 'turns', {turns})"
        )
    mapped = parsed.selectExpr(
        "conv_id", f"CASE {' '.join(when_clauses)} END AS mapped"
    )
    return mapped.selectExpr("conv_id", "mapped.layout", "inline_outer(mapped.turns)")


def _has_value(struct_expr: str, path: str) -> str:
    """Build a predicate that checks a struct for a non-null value at `path`, in any element of nested arrays."""
    fields, array_marker, rest = path.partition("[]")
    accessor = "".join(
        [struct_expr, *(f".`{name}`" for name in fields.split(".") if name)]
    )
    return (
        f"exists({accessor}, item -> {_has_value('item', rest)})"
        if array_marker
        else f"{accessor} IS NOT NULL"
    )
