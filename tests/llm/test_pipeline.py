from collections import Counter

import corpus_pipeline
from linelytics.llm.corpus import SCHEMAS
from tests.llm.samples import count_words, replace_random_words, generate_text, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Synthetic email address.
EMAIL = "someone@example.org"


def make_raw_documents() -> list[tuple]:
    clean_rows = [
        (n, generate_text(n, 100, language), language, f"src{n % 3}")
        for n, language in enumerate(["aa", "bb"] * 45)
    ]
    edge_case_rows = [
        (100, clean_rows[0][1], "aa", "src0"),
        (101, replace_random_words(clean_rows[3][1], 1, 1), "bb", "src0"),
        (102, "12345 !!!", "aa", "src0"),
        (103, None, None, None),
        (104, "", "aa", "src0"),
        (105, f"{generate_text(105, 100)} {EMAIL}", None, "src0"),
        (None, generate_text(106, 100), "aa", None),
        clean_rows[6],
    ]
    return [
        (*row, row[1] and len(row[1]) or None) for row in clean_rows + edge_case_rows
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    table(spark, make_raw_documents(), SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenized = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    language_filtered, deduplicated, pseudonymized, mixed = (
        df.collect() for df in stage_outputs
    )
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += count_words(row.text)

    assert all(df.columns == COLUMNS for df in stage_outputs)
    assert {row.doc_id for row in language_filtered} == {
        *range(90),
        100,
        101,
        105,
        None,
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(90), 105, None]
    )
    assert [row.doc_id for row in set(pseudonymized) - set(deduplicated)] == [105]
    assert all(
        EMAIL not in row.text and row.n_chars == len(row.text) for row in pseudonymized
    )
    assert set(mixed) <= set(pseudonymized) and word_counts[None] == 300
    assert [
        round(word_counts[source] / word_counts["src2"])
        for source in ("src0", "src1", "src2")
    ] == [5, 2, 1]
    assert Counter(row.decoded for row in tokenized) == Counter(
        row.text for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized)


def test_stages_preserve_extra_columns_and_very_long_texts(spark):
    extra_columns = ["score", "kept", "replaced", "size", "copies", "row", "key"]
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{name} string" for name in extra_columns)]
    )
    row = (1, generate_text(1, 100_000), "aa", "src", None, *extra_columns)

    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, table(spark, [row], schema), "")
        assert result.select("doc_id", "text", *extra_columns).collect() == [
            (*row[:2], *extra_columns)
        ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
