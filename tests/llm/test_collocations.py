import random
import re
from collections import Counter

import pytest

from linelytics.llm import jobs, phrase_counts
from linelytics.llm.collocations import find_collocations, rank_collocations
from linelytics.llm.cross_checks import PHRASE_COLLOCATIONS_SQL
from linelytics.llm.phrase_counts import PhraseCountConfig, count_frequent_phrases
from linelytics.llm.workspace import Workspace
from tests.llm.samples import table
from tests.support.duck import connect
from tests.support.tables import assert_same_rows, rows_of

TEXT_SCHEMA = "lang string, text string"
SMALL_CONFIG = PhraseCountConfig(min_count=3, shards=2, calendar_bits=12)


def generate_skewed_texts(seed: int, num_docs: int) -> list[tuple[str, str]]:
    """Generate texts from a small vocabulary with Zipf-distributed frequencies, using every separator type."""
    rng = random.Random(seed)
    vocabulary = [
        "a",
        "A",
        "of",
        "New",
        "york",
        "É",
        "é",
        "日本",
        "x\xa0y",
        "\0",
        *(f"w{i}" for i in range(40)),
    ]
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ".",
        ", ",
        ";",
        ":",
        "!?",
        "\n",
        "\v",
        "\f",
        "\r\n",
    ]

    def generate_document() -> str:
        words = rng.choices(
            vocabulary, [1 / rank for rank in range(1, 51)], k=rng.randrange(80)
        )
        return "".join(word + rng.choice(separators) for word in words)

    return [
        (rng.choice(["en", "en", "de", "", "x\ny"]), generate_document())
        for _ in range(num_docs)
    ]


def reference_counts(
    rows: list[tuple[str, str]], counting: PhraseCountConfig
) -> dict[tuple[str, str], int]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text.encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, counting.max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    return {key: n for key, n in counts.items() if n >= counting.min_count}


@pytest.mark.parametrize(
    ("counting", "first_stops"),
    [
        (PhraseCountConfig(5, 3, 3, 16), [0, 1, 2]),
        (PhraseCountConfig(2, 4, 1, 16), [0, 1, 2]),
        (PhraseCountConfig(5, 3, 2, 7), [0, 1, 1]),
    ],
    ids=["several shards", "one shard and four words", "collisions activate early"],
)
def test_frequent_phrase_counts_are_exact(spark, monkeypatch, counting, first_stops):
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(phrase_counts, "OPEN_BLOCKS", 3)
    monkeypatch.setattr(phrase_counts, "PHRASES_PER_BUNDLE", 7)
    monkeypatch.setattr(phrase_counts, "WORDS_PER_SLICE", 4000)
    rows = generate_skewed_texts(1, 400)

    with Workspace(spark) as workspace:
        result = count_frequent_phrases(
            table(spark, rows, TEXT_SCHEMA), counting, workspace
        )[0].collect()

    assert sorted(((row.lang, row.phrase), row.n) for row in result) == sorted(
        reference_counts(rows, counting).items()
    )
    # Frequent phrases are activated one step after their sub-phrases, well before those are counted on every shard.
    last_stops = {row.phrase: row.last_stop for row in result if row.lang == "en"}
    assert [
        last_stops[phrase] + 1 - counting.shards for phrase in ("a", "a a", "a a a")
    ] == first_stops


def test_edge_case_rows_produce_expected_scores(spark):
    rows = [(None, "New York City, new\tYORK city. ha ha ha ha", 0)] * 3 + [
        ("und", "york", 1),
        (None, None, 2),
    ]
    rows += [("de", "", 3), ("fr", " .\n", 4), ("en", "la " * 300_000, 5)]

    result = find_collocations(
        table(spark, rows, f"{TEXT_SCHEMA}, phrase int"), SMALL_CONFIG
    )

    assert sorted(map(tuple, result.collect())) == [
        ("en", 1, "la la la", 299_998, 300_000, 299_999, 300_000, 999_990),
        ("und", 1, "new york city", 6, 6, 6, 31, 1_000_000),
        ("und", 2, "ha ha ha", 6, 12, 9, 31, 333_333),
    ]


def test_empty_input_returns_no_collocations(spark):
    result = find_collocations(table(spark, [], TEXT_SCHEMA), SMALL_CONFIG)

    assert result.isEmpty() and result.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_scores_avoid_int64_overflow_and_ties_break_by_count_then_byte_order(spark):
    large_count = 10**15
    counts = {
        "p": large_count + 1,
        "q": large_count,
        "p q": large_count,
        "z": 10,
        "é": 10,
        "z z": 10,
        "é é": 10,
        "😀": 20,
        "😀 😀": 20,
    }
    phrases = table(
        spark,
        [("en", *entry) for entry in counts.items()],
        "lang string, phrase string, n bigint",
    )

    ranked = rank_collocations(
        phrases,
        table(spark, [("en", 3 * large_count)], "lang string, words bigint"),
        9,
        50,
    )

    assert [(row.phrase, row.score) for row in ranked.sort("rank").collect()] == [
        ("😀 😀", 1_000_000),
        ("z z", 1_000_000),
        ("é é", 1_000_000),
        ("p q", 999_999),
    ]


def test_job_matches_reference_sql(spark, plant_dir):
    with connect(plant_dir) as connection:
        expected_rows = rows_of(
            connection.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table()
        )

    assert_same_rows(jobs.phrase_collocations(spark, plant_dir), expected_rows)
