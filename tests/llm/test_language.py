import pytest

from linelytics.llm import jobs, language
from linelytics.llm.corpus import read_table
from linelytics.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from linelytics.llm.text_arrays import letter_code_points
from tests.llm.samples import (
    SYLLABLES,
    collect_by_id,
    get_physical_plan,
    generate_text,
    table,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (None, None, "aa"), (1, "unlabelled", None), (2, "", "bb")],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_held_out_documents(spark, plant_dir):
    labels = read_table(spark, plant_dir, "documents").select("doc_id", "lang")
    held_out = (
        jobs.document_languages(spark, plant_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )

    assert len(held_out) > 250
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_estimates_language_proportions_for_multilingual_document(spark, model):
    parts = {
        "aa": generate_text(50, 600, "aa"),
        "bb": generate_text(51, 150, "bb"),
        "cc": generate_text(52, 100, "cc"),
    }
    actual = collect_by_id(
        identify_languages(
            table(spark, [(1, " ".join(parts.values())), (2, parts["bb"])]), model
        )
    )
    total_chars = sum(map(len, parts.values()))

    assert actual[1].proportions == pytest.approx(
        {lang: len(part) / total_chars for lang, part in parts.items()}, abs=0.02
    )
    assert (actual[1].lang_pred, actual[1].score) == (
        "aa",
        pytest.approx(actual[1].proportions["aa"]),
    )
    assert actual[2].proportions == {"bb": 1.0}


def test_high_penalty_suppresses_minority_language(spark, model):
    docs = table(
        spark, [(1, f"{generate_text(53, 500, 'aa')} {generate_text(54, 20, 'bb')}")]
    )

    assert identify_languages(docs, model).first().proportions.keys() == {"aa", "bb"}
    assert identify_languages(docs, model, penalty=100).first().proportions.keys() == {
        "aa"
    }


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = (
        f"{generate_text(55, 50_000, 'aa')} {generate_text(56, 150_000, 'cc')}"
    )
    texts = [
        None,
        "",
        "12 + 34 = 46!",
        long_mixed_text,
        "全然知らない文字ばかりの文章です" * 9,
        generate_text(57, 30, "bb").upper(),
    ]
    rows = [(doc_id, text, "old") for doc_id, text in enumerate(texts)] + [
        (None, texts[5], None)
    ] * 2
    result = identify_languages(
        table(spark, rows, "doc_id bigint, text string, score string"), model
    )
    actual = collect_by_id(result)

    assert result.count() == len(rows) and "Exchange" not in get_physical_plan(result)
    assert [
        (actual[n].lang_pred, actual[n].score, actual[n].proportions) for n in range(3)
    ] == [("und", 0, {})] * 3
    assert actual[3].lang_pred == "cc"
    assert actual[4].lang_pred in SYLLABLES and actual[4].score == 0
    assert actual[5].lang_pred == actual[None].lang_pred == "bb"
    assert identify_languages(table(spark, []), model).collect() == []


def test_breaks_ties_by_language_name(spark):
    duplicate_docs = table(
        spark,
        [(1, generate_text(1, 100), "zz"), (2, generate_text(1, 100), "yy")],
        LABELLED_SCHEMA,
    )

    assert (
        identify_languages(duplicate_docs, train_language_model(duplicate_docs))
        .select("lang_pred", "score")
        .collect()
        == [("yy", 0.5)] * 2
    )


def test_filter_keeps_high_confidence_documents_and_fills_null_language(spark, model):
    monolingual = generate_text(60, 80, "cc")
    mixed = f"{generate_text(61, 200, 'aa')} {generate_text(62, 200, 'cc')}"
    docs = table(
        spark,
        [
            (1, monolingual, None),
            (2, monolingual, "xx"),
            (3, mixed, "aa"),
            (4, "1234", "aa"),
            (5, None, "aa"),
        ],
        LABELLED_SCHEMA,
    )
    untrained_model = train_language_model(table(spark, [], LABELLED_SCHEMA))

    assert sorted(filter_by_language_score(docs, model).collect()) == [
        (1, monolingual, "cc"),
        (2, monolingual, "xx"),
    ]
    assert collect_by_id(filter_by_language_score(docs, untrained_model)).keys() == {
        1,
        2,
        3,
    }
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}


def test_distinguishes_hundreds_of_languages(spark, monkeypatch):
    def generate_ideographic_text(lang_index: int, seed: int) -> str:
        """Generate text in a synthetic language by mapping the shared syllables to a distinct range of ideographs."""
        return generate_text(seed, 60).translate(
            {
                ord("a") + offset: 0x4E00 + 26 * lang_index + offset
                for offset in range(26)
            }
        )

    monkeypatch.setattr(language, "GROUP_CELLS", 100_000)
    model = train_language_model(
        table(
            spark,
            [(n, generate_ideographic_text(n, 1), f"l{n}") for n in range(300)],
            LABELLED_SCHEMA,
        )
    )

    actual = identify_languages(
        table(spark, [(n, generate_ideographic_text(n, 2)) for n in range(300)]), model
    ).collect()

    assert len(actual) == 300 and all(
        row.lang_pred == f"l{row.doc_id}" for row in actual
    )


def test_proportions_match_reference_expectation_maximisation(spark, model):
    text = " ".join(
        generate_text(70 + i, 7 + 5 * (i % 3), lang)
        for i, lang in enumerate([*SYLLABLES] * 9)
    )
    spans = (
        language._TextSpans(letter_code_points([text.encode()]), model)
        .likelihoods[:-1]
        .T.tolist()
    )
    proportions = [1 / 3] * 3
    for _ in range(language.EM_STEPS):
        joint = [
            [prior * likelihood for prior, likelihood in zip(proportions, span)]
            for span in spans
        ]
        proportions = [
            sum(span[lang_index] / sum(span) for span in joint) / len(spans)
            for lang_index in range(3)
        ]

    actual = identify_languages(table(spark, [(1, text)]), model).first()

    assert actual.proportions == pytest.approx(dict(zip(model.languages, proportions)))
