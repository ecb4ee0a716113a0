"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import re
from hashlib import sha256
from itertools import product

import pytest

from linelytics.llm.chat_layouts import (
    UnknownLayoutError,
    extract_turns_from_json,
    extract_turns_from_table,
)
from linelytics.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    extract_masked_text,
    compute_output_digests,
    parse_turns,
)
from tests.llm.samples import collect_by_id, get_physical_plan, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_CONVERSATION = [("user", "Hi"), ("assistant", "Hello")]
RECORD_FORMAT_CASES = [
    ("turn_rows", {"turn": 0, "role": "Human", "text": "Hi"}, [("Human", "Hi")]),
    (
        "messages",
        {
            "messages": [
                {"role": "User", "content": "Hi"},
                {"role": "model", "content": "Hello"},
            ],
            "prompt": "x",
        },
        SIMPLE_CONVERSATION,
    ),
    (
        "message_parts",
        {
            "messages": [
                {
                    "role": "user",
                    "content": [
                        {"type": "text", "text": "H"},
                        {"type": "text", "text": "i"},
                    ],
                }
            ]
        },
        SIMPLE_CONVERSATION[:1],
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        SIMPLE_CONVERSATION,
    ),
    (
        "instruction_output",
        {"instruction": "Hi", "input": "", "output": "Hello", "layout": 3},
        SIMPLE_CONVERSATION,
    ),
    (
        "instruction_response",
        {"instruction": "Sum", "context": "1 2", "response": "3"},
        [("user", "Sum\n\n1 2"), ("assistant", "3")],
    ),
    (
        "prompt_completion",
        {"system": "Be kind", "prompt": "Hi", "completion": "Hello"},
        [("system", "Be kind"), *SIMPLE_CONVERSATION],
    ),
    ("question_answer", {"answer": "Hello", "question": "Hi"}, SIMPLE_CONVERSATION),
]


def format_and_parse(turns, template=ChatTemplate()):
    formatted = format_conversations(turns, template)
    return collect_by_id(
        formatted.withColumns(
            {"turns": parse_turns(template), "masked": extract_masked_text(template)}
        ),
        "conv_id",
    )


@pytest.mark.parametrize(
    ("layout", "record", "turns"),
    RECORD_FORMAT_CASES,
    ids=[layout for layout, _, _ in RECORD_FORMAT_CASES],
)
def test_detects_layout_from_table_schema(spark, tmp_path, layout, record, turns):
    (tmp_path / "records.json").write_text(json.dumps({"conv_id": 1, **record}))

    assert extract_turns_from_table(spark.read.json(str(tmp_path))).collect() == [
        (1, layout, n, *message) for n, message in enumerate(turns)
    ]


def test_detects_layout_per_json_record(spark):
    invalid_records = [None, "{broken", "[]", '{"prompt": "no reply"}']
    records = table(
        spark,
        enumerate(
            [json.dumps(record) for _, record, _ in RECORD_FORMAT_CASES]
            + invalid_records
        ),
        "conv_id int, record string",
    )
    expected_rows = [
        (conv_id, layout, n, *message)
        for conv_id, (layout, _, turns) in enumerate(RECORD_FORMAT_CASES)
        for n, message in enumerate(turns)
    ]
    expected_rows += [
        (len(RECORD_FORMAT_CASES) + n, None, None, None, None)
        for n in range(len(invalid_records))
    ]

    assert extract_turns_from_json(records).collect() == expected_rows


def test_rejects_unknown_table_layout(spark):
    with pytest.raises(UnknownLayoutError, match=re.escape("posts[].body")):
        extract_turns_from_table(
            table(spark, [], "conv_id int, posts array<struct<body: string>>")
        )


def test_loss_mask_covers_only_assistant_text(spark):
    result = format_and_parse(
        table(
            spark,
            [(1, 1, "assistant", "😀 </turn>"), (1, 0, "user", r"a\b")],
            TURN_SCHEMA,
        )
    )[1]

    assert (
        result.formatted
        == "<turn>user<says>a\\b</turn>\n<turn>assistant<says>😀 <\\/turn></turn>\n"
    )
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == [r"😀 <\/turn>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[open]", "[|]", "[close]")]
)
def test_escaping_prevents_delimiter_injection(spark, template):
    prefix = template.closing[0]
    suffix = template.closing[1:]
    fragments = [
        "",
        template.opening,
        template.divider,
        template.closing,
        prefix,
        suffix,
        "\\",
        "\n",
        "\ufeff",
        "$1",
    ]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    turns = [turn for text in texts for turn in ((text, "x"), ("assistant", text))]
    result = format_and_parse(
        table(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA),
        template,
    )[1]

    assert result.turns == turns
    assert result.masked == "".join(texts)
    assert (
        result.formatted.count(template.opening)
        == result.formatted.count(template.closing)
        == len(turns)
    )


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = "é" * 1_000_000
    ordered_turns = [
        (0, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "assistant", "a b"),
        (None, "assistant", long_text),
    ]
    rows = [(None, *turn, "extra", "extra") for turn in reversed(ordered_turns)]
    turns = extract_turns_from_table(
        table(spark, rows, f"{TURN_SCHEMA}, segment string, prompt string")
    )
    result = format_and_parse(turns)[None]

    assert result.turns == [(role or "", text or "") for _, role, text in ordered_turns]
    assert result.masked == "aaa b" + long_text
    assert get_physical_plan(format_conversations(turns)).count("Exchange") == 1
    assert (
        format_and_parse(extract_turns_from_table(table(spark, [], TURN_SCHEMA))) == {}
    )


def test_rejects_delimiters_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate("### ", ": ", "\n")


def test_ignores_struct_column_named_like_optional_field(spark):
    records = table(
        spark, [(1, "Hi", "Hello")], "conv_id bigint, prompt string, completion string"
    )

    turns = extract_turns_from_table(
        records.selectExpr("*", "named_struct('os', 'any') AS system")
    )

    assert [(row.role, row.text) for row in turns.collect()] == SIMPLE_CONVERSATION


def test_output_digests_match_input_digests(spark):
    messages = [
        ("user", "\\### Assistant: </turn>"),
        ("assistant", "é</turn>"),
        ("user", None),
        ("assistant", "😀"),
    ]
    turns = table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURN_SCHEMA,
    )

    result = compute_output_digests(format_conversations(turns)).first()

    serialized = "".join(f"{role}\n{text or ''}\n" for role, text in messages)
    assert result[:5] == (
        1,
        4,
        sha256(serialized.encode()).hexdigest(),
        9,
        sha256("é</turn>😀".encode()).hexdigest(),
    )
