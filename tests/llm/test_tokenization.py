import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linelytics.llm import jobs
from linelytics.llm.bpe import StreamDecoder, StreamEncoder, Vocabulary
from linelytics.llm.corpus import read_table
from linelytics.llm.tokenization import (
    CHUNK_SIZE,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_vocabulary,
)
from tests.llm.samples import get_physical_plan, generate_text, table

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "'",
    "'ll",
    "'s",
    "l",
    " ",
    "  ",
    "\n",
    "\xa0",
    "a" * 40,
    "!" * 35,
    " " * 33,
    "7",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return StreamEncoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return StreamDecoder(vocabulary)


def unpack_token_ids(chunks: list[bytes]) -> list[int]:
    return np.frombuffer(b"".join(chunks), np.int32).tolist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=1500, deadline=None)
@given(edge_case_texts, st.integers(1, 60))
@example(" \xa0<|endoftext|><|endoftext|>", 1)
def test_encoding_matches_reference_tokenizer_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    chunks = [
        encoder.feed(text[offset : offset + chunk_size])
        for offset in range(0, len(text), chunk_size)
    ]

    assert (
        unpack_token_ids([*chunks, encoder.feed("", final=True)])
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("before", ["\n\n", " \xa0", "  ", "'l", " " * 40])
def test_encodes_special_token_near_chunk_boundary(encoder, library, before):
    for start in range(CHUNK_SIZE - 40, CHUNK_SIZE + 5):
        text = (
            ("word " * CHUNK_SIZE)[: start - len(before)]
            + before
            + "<|endoftext|> and so it goes on" * 3
        )
        chunks = [
            encoder.feed(text[:CHUNK_SIZE]),
            encoder.feed(text[CHUNK_SIZE:], final=True),
        ]

        assert (
            unpack_token_ids(chunks)
            == library.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    "alphabet", ["etaoinshr", "-", "=-_.*", "0123", " \n", "ÃÂ", "日本語é", "😀🙂"]
)
def test_encodes_very_long_pretoken_in_constant_memory(
    encoder, library, vocabulary, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=30_000))
    chunks = []
    for offset in range(0, len(text), 777):
        chunks.append(encoder.feed(text[offset : offset + 777]))
        assert encoder.held_bytes < 2 * vocabulary.lookahead + 500

    assert (
        unpack_token_ids([*chunks, encoder.feed("", final=True)])
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_accounts_for_merge_chains():
    def compute_lookahead(*pairs: bytes) -> int:
        tokens = [bytes([byte]) for byte in range(256)] + list(pairs)
        return Vocabulary(
            tokens, [(*pair, tokens.index(pair)) for pair in pairs], {}, (), (), ()
        ).lookahead

    # A trailing "e" affects whether "ab" merges in "abcd" only when the merges are applied from right to left.
    assert compute_lookahead(b"de", b"cd", b"bc", b"ab") == 4
    assert compute_lookahead(b"ab", b"bc", b"cd", b"de") == 1


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=12))
def test_incremental_decoding_matches_reference_tokenizer(decoder, library, token_ids):
    text = "".join(decoder.feed([token_id]) for token_id in token_ids) + decoder.feed(
        [], final=True
    )

    assert text == library.decode(token_ids, skip_special_tokens=False)


def test_job_matches_reference_tokenizer(spark, plant_dir, library):
    docs = read_table(spark, plant_dir, "documents").collect()
    encodings = library.encode_batch(
        [row.text for row in docs], add_special_tokens=False
    )
    expected = [
        (
            row.doc_id,
            len(encoding),
            sha256(",".join(map(str, encoding.ids))),
            sha256(row.text),
        )
        for row, encoding in zip(docs, encodings)
    ]

    assert sorted(jobs.bpe_round_trip(spark, plant_dir).collect()) == sorted(expected)


def test_round_trips_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        "",
        "a<|endoftext|> b",
        "\ufeff\0 😀",
        generate_text(1, 100_000, "cc"),
        "twice",
        "twice",
    ]
    docs = table(
        spark,
        [(None, text, "old", 1) for text in texts],
        "doc_id bigint, text string, token_ids string, decoded int",
    )

    for result in (
        encode_and_decode(docs, vocabulary),
        decode_tokens(encode_texts(docs, vocabulary), vocabulary),
    ):
        rows = result.collect()
        assert result.columns == docs.columns and "Exchange" not in get_physical_plan(
            result
        )
        assert [row.decoded for row in rows] == [text or "" for text in texts]
        assert [row.token_ids for row in rows] == [
            library.encode(text or "").ids for text in texts
        ]
    assert encode_and_decode(table(spark, []), vocabulary).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    token_ids_df = table(
        spark, [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )

    assert [
        row.decoded for row in decode_tokens(token_ids_df, vocabulary).collect()
    ] == ["", "ab"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
