import random
from itertools import pairwise

import pytest

from linelytics.llm import jobs, open_buckets
from linelytics.llm.corpus import read_table
from linelytics.llm.fingerprints import MinHashConfig
from linelytics.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from linelytics.llm.open_buckets import BLOCK_SHINGLES
from linelytics.llm.stars import star_components
from linelytics.llm.workspace import BROADCAST_ROWS, RowBound, Workspace
from tests.llm.samples import (
    collect_by_id,
    brute_force_components,
    replace_random_words,
    generate_text,
    shingle_set,
    find_connected_components,
    table,
)


def generate_near_duplicate_texts() -> dict[int, str]:
    """Generate a large near-threshold cluster, a chain of edits, exact duplicates, and texts sharing only boilerplate."""
    template = generate_text(1, 120)
    boilerplate = generate_text(2, 90)
    chain = [generate_text(3, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1000 + step, 3))
    near_threshold = [
        replace_random_words(template, seed, 1 + seed % 4) for seed in range(200)
    ]
    variants = [
        replace_random_words(text, 2000 + seed, 1)
        for seed, text in enumerate(near_threshold[:40])
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 3 + seed % 25)}"
        for seed in range(100, 180)
    ]
    texts = (
        near_threshold
        + variants
        + chain
        + boilerplate_texts
        + [generate_text(4, 50)] * 150
    )
    random.Random(0).shuffle(texts)
    return {3 * i - 100: text for i, text in enumerate(texts)}


def fill_form_template(template: str, seed: int, num_fields: int, answers: int) -> str:
    """Replace random words with one of `answers` values per position, so different forms share field values."""
    rng = random.Random(str(seed))
    words = template.split()
    for position in rng.sample(range(len(words)), num_fields):
        words[position] = f"field{position}answer{rng.randrange(answers)}"
    return " ".join(words)


@pytest.fixture
def sets_shipped(spark, monkeypatch):
    """Return a function that counts the full shingle sets sent to the exact search for the given texts."""
    original_spanning_links = open_buckets._spanning_links

    def count_shingle_sets(texts: list[str]) -> int:
        set_count = spark.sparkContext.accumulator(0)

        def spanning_links_spy(tile, percent):
            set_count.add(len(tile))
            return original_spanning_links(tile, percent)

        monkeypatch.setattr(open_buckets, "_spanning_links", spanning_links_spy)
        find_near_duplicates(table(spark, enumerate(texts)), MinHashConfig(3, 85))
        return set_count.value

    return count_shingle_sets


@pytest.mark.parametrize(
    ("block_shingles", "broadcast_rows"),
    [(BLOCK_SHINGLES, BROADCAST_ROWS), (20_000, 0)],
)
def test_components_match_brute_force(
    spark, monkeypatch, block_shingles, broadcast_rows
):
    monkeypatch.setattr("linelytics.llm.workspace.BROADCAST_ROWS", broadcast_rows)
    texts = generate_near_duplicate_texts()
    actual = collect_by_id(
        find_near_duplicates(
            table(spark, texts.items()), MinHashConfig(3, 85), block_shingles
        )
    )

    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == brute_force_components(texts, 3, 85)
    assert all(
        row.kept == (row.component_id == doc_id) for doc_id, row in actual.items()
    )


def test_job_matches_brute_force(spark, plant_dir):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, plant_dir, "documents").collect()
    }
    components = brute_force_components(texts, 3, 85)
    expected = [
        (i, len(shingle_set(text, 3)), components[i], components[i] == i)
        for i, text in texts.items()
    ]

    assert sorted(jobs.near_duplicate_groups(spark, plant_dir).collect()) == sorted(
        expected
    )


def test_default_deduplication_matches_brute_force_on_five_word_shingles(
    spark, plant_dir
):
    docs = read_table(spark, plant_dir, "documents")
    components = brute_force_components(
        {row.doc_id: row.text for row in docs.collect()}, 5, 80
    )

    assert collect_by_id(drop_near_duplicates(docs)).keys() == set(components.values())


def test_exact_search_input_scales_linearly_with_template_variants(sets_shipped):
    template = generate_text(1, 150)
    variants = [
        replace_random_words(template, seed, 1 + seed % 4) for seed in range(16_000)
    ]

    assert 0 < sets_shipped(variants) <= 5 * sets_shipped(variants[:4000])


def test_exact_search_input_scales_linearly_with_non_duplicate_forms(sets_shipped):
    template = generate_text(1, 150)
    forms = [fill_form_template(template, seed, 6, answers=5) for seed in range(16_000)]

    assert 0 < sets_shipped(forms) <= 5 * sets_shipped(forms[:4000])


@pytest.mark.parametrize(
    ("width", "percent", "broadcast_rows"), [(3, 85, BROADCAST_ROWS), (5, 80, 0)]
)
def test_exact_search_recovers_components_in_split_and_unsplit_groups(
    spark, monkeypatch, width, percent, broadcast_rows
):
    monkeypatch.setattr("linelytics.llm.workspace.BROADCAST_ROWS", broadcast_rows)
    forms = [
        fill_form_template(generate_text(1, 150), seed, 4 + seed % 4, answers=2)
        for seed in range(260)
    ]
    forms += [
        fill_form_template(form, -seed, 1 + seed % 5, answers=2)
        for seed, form in enumerate(forms[:20])
    ]
    forms += [
        " ".join(form.split()[2 * seed :]) for seed, form in enumerate(forms[20:40])
    ]
    # This group is too small to be worth splitting.
    small_group = 2 * [
        fill_form_template(generate_text(2, 150), seed, 20, answers=2)
        for seed in range(5)
    ]
    texts = dict(enumerate(forms + small_group))
    members = [(int(doc_id < len(forms)), doc_id, doc_id) for doc_id in texts]
    members += [(2 + doc_id % 3, doc_id, doc_id) for doc_id in range(len(forms))]
    minhash = MinHashConfig(width, percent)
    original_split = open_buckets._split_where_cheaper
    split_flags = set()

    def split_spy(*args):
        assignments = original_split(*args)
        split_flags.update(row.pool != 0 for row in assignments.collect())
        return assignments

    monkeypatch.setattr(open_buckets, "_split_where_cheaper", split_spy)
    shingle_sets = table(spark, texts.items()).select(
        "doc_id", minhash.shingle_set("text").alias("shingles")
    )
    buckets = table(spark, members, "bucket bigint, doc_id bigint, component bigint")
    with Workspace(spark) as workspace:
        stored_sets = workspace.store(shingle_sets)
        edges = open_buckets.find_missed_edges(
            buckets, stored_sets, minhash, 4000, RowBound(len(members)), workspace
        ).collect()

    assert split_flags == {True, False}
    assert find_connected_components(texts, edges) == brute_force_components(
        texts, width, percent
    )


def test_deduplication_keeps_one_row_per_component_and_all_null_or_blank_rows(spark):
    long_text = generate_text(5, 100_000)
    retained = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "two words"),
        (7, long_text),
        (9, "again"),
        (None, long_text),
    ]
    duplicates = [
        (6, "Two\tWORDS"),
        (8, replace_random_words(long_text, 1, 500)),
        (9, "again"),
    ]
    rows = [(*row, "extra", False) for row in retained + duplicates]
    docs = table(
        spark, rows, "doc_id bigint, text string, copy_id string, kept boolean"
    )
    result = drop_near_duplicates(docs)

    assert result.columns == docs.columns
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        rows[: len(retained)], key=str
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_star_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(1).sample(range(1000), 100)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7, 7),
        (2000, 5000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    with Workspace(spark) as workspace:
        actual = star_components(
            table(spark, edges, "a bigint, b bigint"), workspace
        ).collect()

    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
