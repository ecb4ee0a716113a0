import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linelytics.llm.fingerprints import (
    MinHashConfig,
    find_shared_buckets,
    verify_jaccard,
    with_fingerprints,
)
from linelytics.llm.text_arrays import hash_shingles, hash_words, mix_hash64
from tests.llm.samples import (
    collect_by_id,
    replace_random_words,
    get_physical_plan,
    generate_text,
    shingle_set,
    table,
)


@given(
    st.lists(st.text("ab é\0", max_size=40), min_size=1, max_size=6), st.integers(1, 5)
)
def test_hashing_preserves_shingle_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(row.tolist())
        for row in hash_shingles(
            hash_words([text.encode() for text in texts]), shingle_size
        ).rows()
    ]
    reference_sets = [shingle_set(text, shingle_size) for text in texts]

    assert [[len(a & b) for b in hashed_sets] for a in hashed_sets] == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_signature_contains_minimum_of_each_hash_function(spark):
    minhash = MinHashConfig(seed=7)
    coefficients = mix_hash64(
        mix_hash64(np.arange(1, 2 * minhash.permutations + 1, dtype=np.uint64))
        + np.uint64(7)
    ).reshape(-1, 2)
    docs = table(
        spark,
        enumerate([generate_text(1, 300), "", "one", None, generate_text(2, 6), ""]),
    )

    for shingles, signature in docs.select(
        minhash.shingle_set("text"), minhash.sketch("text").signature
    ).collect():
        keys = [shingle % 2**64 >> 32 for shingle in shingles]
        hashes = (
            [(multiplier * key + offset) % 2**64 >> 32 for key in keys]
            for multiplier, offset in coefficients.tolist()
        )
        assert signature == b"".join(
            min(values, default=2**32 - 1).to_bytes(4) for values in hashes
        )


def test_signature_similarity_estimates_jaccard_similarity(spark):
    minhash = MinHashConfig()
    original = generate_text(1, 400)
    variants = [
        replace_random_words(original, num_edits, num_edits)
        for num_edits in (0, 2, 10, 25, 60, 400)
    ]
    pairs = table(
        spark, [(original, variant) for variant in variants], "one string, other string"
    )
    signatures = pairs.select(
        "other",
        *(
            minhash.sketch(name).signature.alias(f"{name}_signature")
            for name in pairs.columns
        ),
    )

    for other_text, similarity in signatures.select(
        "other", minhash.likeness("one_signature", "other_signature")
    ).collect():
        a = shingle_set(original, 5)
        b = shingle_set(other_text, 5)
        assert similarity == pytest.approx(len(a & b) / len(a | b), abs=0.12)


def test_fingerprints_handle_edge_case_rows(spark):
    long_text = generate_text(2, 200_000)
    texts = [
        None,
        "",
        " \n\t",
        "One two",
        "one\nTWO",
        "É",
        "é",
        long_text,
        long_text + " more",
        "x" * 1_000_000,
    ]
    rows = [(doc_id, text, "old", 1) for doc_id, text in enumerate(texts)] + [
        (None, "One two", None, 1)
    ] * 2
    result = with_fingerprints(
        table(spark, rows, "doc_id bigint, text string, Signature string, `a.b` int")
    )
    rows_by_id = collect_by_id(result)

    assert result.count() == len(rows) and "Exchange" not in get_physical_plan(result)
    assert sorted(result.columns) == [
        "a.b",
        "doc_id",
        "n_shingles",
        "set_digest",
        "signature",
        "text",
    ]
    assert [rows_by_id[doc_id].n_shingles for doc_id in range(len(texts))] == [
        len(shingle_set(text, 5)) for text in texts
    ]
    assert (
        rows_by_id[0].signature
        == rows_by_id[1].signature
        == rows_by_id[2].signature
        == b"\xff" * 500
    )
    assert (
        rows_by_id[3].signature == rows_by_id[4].signature == rows_by_id[None].signature
    )
    assert rows_by_id[5].signature != rows_by_id[6].signature
    assert rows_by_id[7].set_digest != rows_by_id[8].set_digest


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprints(table(spark, [])).collect() == []


def test_only_similar_texts_share_lsh_bucket(spark):
    original = generate_text(3, 300)
    docs = table(
        spark,
        [
            (5, original),
            (9, replace_random_words(original, 1, 2)),
            (2, generate_text(4, 300)),
        ],
    )
    members = find_shared_buckets(with_fingerprints(docs), MinHashConfig()).collect()

    assert {(row.doc_id, row.anchor, row.members) for row in members} == {
        (5, 5, 2),
        (9, 5, 2),
    }


def test_jaccard_threshold_is_inclusive(spark):
    shingle_sets = table(
        spark,
        [(n, list(range(n))) for n in (79, 80, 100)],
        "doc_id bigint, shingles array<bigint>",
    )
    pairs = table(spark, [(100, 80), (100, 79)], "a bigint, b bigint")

    assert verify_jaccard(pairs, shingle_sets, MinHashConfig()).collect() == [(100, 80)]


def test_default_lsh_bands_have_low_false_negative_rate():
    assert (
        MinHashConfig().band_miss < 1e-4
        and MinHashConfig(min_percent=85).band_miss < 1e-6
    )
    with pytest.raises(ValueError):
        MinHashConfig(min_percent=0)
