"""Check jobs against their reference SQL on a synthetic corpus of characters that engines often handle differently."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linelytics.llm import cross_checks, jobs
from tests.support.tables import assert_same_rows

# Special case mappings, characters that sort differently in UTF-8 and UTF-16, and whitespace that is not a delimiter.
EDGE_CASE_WORDS = [
    "a",
    "A",
    "É",
    "é",
    "İ",
    "K",
    "￮",
    "\U0001f600",
    "a\0b",
    "\x85",
    "\xa0",
    "\x1c",
    " ",
    "#",
    "\\",
]
SEPARATORS = [" "] * 12 + ["\t", "  ", "\n", "\v", "\f", "\r", ". ", ",", "?!"]
IDS = [-(2**63), 2**63 - 1, 2**53, 2**53 + 1, *range(-200, 200)]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    source_dir = tmp_path_factory.mktemp("awkward")
    sizes = rng.choices([0, 1, 2, 49, 50, 120], k=200)
    texts = [
        "".join(
            rng.choice(EDGE_CASE_WORDS) + rng.choice(SEPARATORS) for _ in range(size)
        )
        for size in sizes
    ]
    texts += [None, " \n", *(text.replace(" ", "\r\n") for text in texts[:30])]
    documents = {
        "doc_id": IDS,
        "text": ["far", "far", "near", "near", *rng.choices(texts, k=len(IDS) - 4)],
        "lang": rng.choices([None, "und", "", "aa"], k=len(IDS)),
        "source": rng.choices([None, "", "NaN", "None", "web", "Web"], k=len(IDS)),
        "n_chars": [0] * len(IDS),
    }
    labels = {"doc_id": IDS[:300]} | {
        name: rng.choices([0, 1, None], k=300) for name in ("quality", "toxic")
    }
    pq.write_table(pa.table(documents), source_dir / "documents.parquet")
    pq.write_table(pa.table(labels), source_dir / "labels.parquet")
    return str(source_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.phrase_collocations,
            cross_checks.PHRASE_COLLOCATIONS_SQL,
            id="collocations",
        ),
        pytest.param(
            jobs.exact_duplicate_groups,
            cross_checks.EXACT_DUPLICATE_GROUPS_SQL,
            id="duplicates",
        ),
        pytest.param(
            jobs.filter_interactions, cross_checks.FILTER_INTERACTIONS_SQL, id="filters"
        ),
    ],
)
def test_job_matches_reference_sql_on_edge_case_characters_and_ids(
    spark, awkward_dir, job, statement
):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{awkward_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        expected_rows = [dict(zip(result.columns, row)) for row in result.fetchall()]

    assert len(expected_rows) > 50
    assert_same_rows(job(spark, awkward_dir), expected_rows)
