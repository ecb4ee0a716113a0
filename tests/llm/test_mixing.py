import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from linelytics.llm import jobs, mixing
from linelytics.llm.corpus import read_table, word_count
from linelytics.llm.mixing import MixConfig, mix_sources, resample_sources
from tests.llm.samples import count_words, table

SIZED = "doc_id bigint, source string, tokens int"
WEIGHTS = "source string, weight int"


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap each target at three times its source size, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if scale * uncapped[source] > 3 * sizes[source]
            }
        ):
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def group_by_source(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6000 + ["raised"] * 1500 + ["tiny"] * 20 + [None] * 900
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SIZED), {"hot": 1, "raised": 3, "tiny": 5, None: 1}


def test_job_meets_redistributed_targets(spark, plant_dir):
    docs = group_by_source(read_table(spark, plant_dir, "documents").collect())
    sizes = {
        source: sum(count_words(row.text) for row in rows)
        for source, rows in docs.items()
    }
    targets = reference_capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    mixed = group_by_source(jobs.source_mix(spark, plant_dir).collect())

    for source, rows in docs.items():
        assert {row.doc_id: row.size for row in mixed[source]} == {
            row.doc_id: count_words(row.text) for row in rows
        }
        assert all(
            row.source_size == sizes[source]
            and math.isclose(row.target, targets[source])
            for row in mixed[source]
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in mixed[source]
        )
        assert sum(row.taken for row in mixed[source]) == pytest.approx(
            targets[source], rel=0.02
        )


def test_rates_are_exponentially_tilted_and_rounded_to_meet_targets(spark, skewed):
    docs, weights = skewed
    result = mix_sources(
        docs, table(spark, weights.items(), WEIGHTS), col("tokens")
    ).collect()
    mixed = group_by_source(result)
    targets = reference_capped_targets(
        {source: sum(row.size for row in rows) for source, rows in mixed.items()},
        weights,
    )

    for source, rows in mixed.items():
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            targets[source], rel=1e-4
        )
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            targets[source], rel=1e-3
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )
    assert {row.copies for row in mixed["tiny"]} == {3}
    repartitioned_result = mix_sources(
        docs.repartition(7), table(spark, weights.items(), WEIGHTS), col("tokens")
    ).collect()
    assert {row.doc_id: row.copies for row in repartitioned_result} == {
        row.doc_id: row.copies for row in result
    }


def test_rate_is_uniform_per_source_when_length_power_is_zero(spark, skewed):
    docs, weights = skewed
    mixed = mix_sources(
        docs,
        table(spark, weights.items(), WEIGHTS),
        col("tokens"),
        MixConfig(budget_share=0.5, length_power=0),
    )
    rows = mixed.where("size > 0").collect()

    assert all(
        row.rate == pytest.approx(row.target / row.source_size, rel=1e-4)
        for row in rows
    )
    assert sum(row.size * row.copies for row in rows) == pytest.approx(
        sum(row.size for row in rows) / 2, rel=1e-3
    )


def test_resampling_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, "a", long_text),
        (2, "a", None),
        (3, "empty", ""),
        (4, "unlisted", "x y"),
    ] + [(None, None, "x y")] * 2
    docs = table(
        spark,
        [(*row, "s", 9) for row in rows],
        "doc_id bigint, source string, text string, size string, row int",
    )
    result = resample_sources(
        docs,
        table(spark, [("a", 1), ("empty", 1), (None, 1), ("gone", 4)], WEIGHTS),
        word_count(),
    )

    assert result.columns == docs.columns
    assert Counter(map(tuple, result.collect())) == {
        (1, "a", long_text, "s", 9): 1,
        (None, None, "x y", "s", 9): 6,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            table(spark, [], SIZED), table(spark, [], WEIGHTS), col("tokens")
        ).collect()
        == []
    )


def test_meets_targets_with_null_or_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    docs = table(spark, [(None, "a", 100), (7, "b", 100)] * 1000, SIZED)

    mixed = mix_sources(
        docs, table(spark, [("a", 5), ("b", 2)], WEIGHTS), col("tokens")
    )

    assert dict(mixed.groupBy("source").sum("copies").collect()) == {
        "a": 1429,
        "b": 571,
    }
