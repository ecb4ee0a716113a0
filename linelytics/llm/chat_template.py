"""Render canonical turns as training text with a loss mask, and parse both back, using only Spark SQL."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linelytics.functions.sql import literal
from linelytics.llm.chat_layouts import ASSISTANT


@dataclass(frozen=True)
class ChatTemplate:
    r"""Markers for rendering a turn as `opening`, the role, `divider`, the text, `closing` and a newline.

    A marker inside a role or text is escaped with a backslash after its first character, as in
    `<\/turn>`; an already escaped marker gets one more. This prevents turn injection, makes the
    escaping fully reversible, and leaves all other text, including backslashes, unchanged.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        prefix = re.escape(self.opening[:1])
        if len(set(self._markers)) < 3 or not all(
            re.fullmatch(rf"{prefix}[^{prefix}\\]+", m) for m in self._markers
        ):
            raise ValueError(
                "The markers must differ, and share a first character that is nowhere else in them"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def _before_marker(self, strip_pattern: str) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in self._markers)
        return literal(
            rf"({re.escape(self.opening[0])}){strip_pattern}(?=\\*+(?:{suffixes}))"
        )

    def escape(self, value: str) -> str:
        return f"regexp_replace({value}, {self._before_marker('')}, {literal(r'$1\\')})"

    def unescape(self, value: str) -> str:
        return f"regexp_replace({value}, {self._before_marker(r'\\')}, '$1')"


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each turn as a `segment`, with the `text_start` and `text_length` of its message text.

    Offsets are zero-based code points. Null roles and texts are treated as empty. No shuffle is
    needed, so this also works for conversations too long to fit in a single value.
    """
    filled = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    header = f"concat({literal(template.opening)}, {template.escape('role')}, {literal(template.divider)})"
    escaped = filled.selectExpr(
        "conv_id",
        "turn",
        "role",
        f"{header} AS header",
        f"{template.escape('text')} AS body",
    )
    return escaped.selectExpr(
        "* EXCEPT (header, body)",
        f"concat(header, body, {literal(template.closing)}, '\\n') AS segment",
        "length(header) AS text_start",
        "length(body) AS text_length",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate `(conv_id, turn, role, text)` into one row per `conv_id` with `formatted` text and `loss_spans`.

    The spans, `(start, length)` in zero-based code points, cover exactly the assistant texts.
    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are
    kept, and rows with a null `conv_id` form one conversation. Texts are never truncated. Other
    columns are ignored, and empty input produces no rows.
    """
    order_by = "turn NULLS LAST, role, substring(segment, text_start + 1, text_length)"
    end_offset = f"sum(length(segment)) OVER (PARTITION BY conv_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    segments = render_turns(turns, template).selectExpr(
        "*", f"{end_offset} - length(segment) + text_start AS start"
    )
    conversations = segments.groupBy("conv_id").agg(
        expr(
            "sort_array(collect_list(struct(start, text_length AS length, role, segment))) AS turns"
        )
    )
    assistant_turns = f"filter(turns, turn -> turn.role = '{ASSISTANT}')"
    return conversations.selectExpr(
        "conv_id",
        "array_join(turns.segment, '') AS formatted",
        f"transform({assistant_turns}, turn -> struct(turn.start, turn.length)) AS loss_spans",
    )


def parse_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the `formatted` column back into an array of `(role, text)` structs."""
    opening, divider, closing = (
        re.escape(marker)
        for marker in (template.opening, template.divider, template.closing)
    )
    turn_pattern = literal(f"(?s){opening}(.*?){divider}(.*?){closing}")
    roles, texts = (
        f"regexp_extract_all(formatted, {turn_pattern}, {group})" for group in (1, 2)
    )
    turn_struct = f"named_struct('role', {template.unescape('speaker')}, 'text', {template.unescape('said')})"
    return expr(f"zip_with({roles}, {texts}, (speaker, said) -> {turn_struct})")


def extract_masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract, unescape and concatenate the parts of the `formatted` column covered by `loss_spans`."""
    # UTF-32 is fixed-width, so a span can be sliced without scanning from the start. The slice begins
    # one character early so that a byte order mark at the start of the span is preserved as text.
    span_text = "substring(decode(substring(wide, 4 * span.start - 3, 4 * span.length + 4), 'UTF-32'), 2)"
    masked_text = (
        f"array_join(transform(loss_spans, span -> {template.unescape(span_text)}), '')"
    )
    return expr(
        f"transform(array(encode(formatted, 'UTF-32')), wide -> {masked_text})[0]"
    )


def compute_output_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and digests of each conversation's turns and masked text, for validation against the input.

    Turns are hashed as role and text, each followed by a newline. No rows are dropped.
    """
    return formatted.withColumns(
        {"turns": parse_turns(template), "masked": extract_masked_text(template)}
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
