"""Encode documents to byte-level BPE token ids and decode them back to text, without a shuffle."""

import json
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.normalizers import Replace

from linelytics.llm.bpe import CodeRanges, StreamDecoder, StreamEncoder, Vocabulary
from linelytics.llm.corpus import with_struct_fields
from linelytics.llm.text_arrays import sizes_to_offsets, runs, use_small_batches

# Number of characters or token ids fed to the streaming encoder or decoder per call.
CHUNK_SIZE = 16_384

# Printable bytes, which tokenizer files store as is. All others are mapped to code points from U+0100.
_VISIBLE_BYTE = re.compile("[!-~¡-¬®-ÿ]")


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(spec)
    token_to_id = spec["model"]["vocab"]
    remapped_code_points = count(0x100)
    code_point_to_byte = {
        byte if _VISIBLE_BYTE.match(chr(byte)) else next(remapped_code_points): byte
        for byte in range(256)
    }
    special_ids = {added["content"]: added["id"] for added in spec["added_tokens"]}
    id_to_bytes = {
        token_id: token.translate(code_point_to_byte).encode("latin-1")
        for token, token_id in token_to_id.items()
        if token not in special_ids
    }
    id_to_bytes |= {
        token_id: content.encode() for content, token_id in special_ids.items()
    }

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    merge_ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    if len(merge_ranks) < len(merges) or any(
        merge_ranks.get(part, -1) > rank
        for rank, merge in enumerate(merges)
        for part in merge[:2]
    ):
        raise ValueError(
            "The lookahead is only bounded if each token is made by one merge, before it is used"
        )
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return Vocabulary(
        tokens, merges, special_ids, *map(_code_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, overwriting any column of that name.

    Null and empty texts have no tokens. Special tokens in the text map to their ids, and none are added.
    All rows are kept, including duplicates, and empty input gives empty output.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(vocabulary)
        for texts in chain.from_iterable(map(runs, batches)):
            yield _to_list_array([_encode(encoder, text) for text in texts])

    use_small_batches(docs.sparkSession)
    return docs.withColumn("token_ids", arrow_udf(encode, "array<int>")("text"))


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, overwriting any column of that name.

    A null array decodes to an empty string, and special tokens decode to their strings. All rows are kept.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(vocabulary)
        for batch in batches:
            rows = (
                ids.values.drop_null().to_numpy() if ids.is_valid else np.empty(0)
                for ids in batch
            )
            yield pa.array([_decode(decoder, ids) for ids in rows], pa.string())

    use_small_batches(docs.sparkSession)
    return docs.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_tokens` in a single UDF."""

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(vocabulary)
        decoder = StreamDecoder(vocabulary)
        for texts in chain.from_iterable(map(runs, batches)):
            encoded = [_encode(encoder, text) for text in texts]
            decoded = [_decode(decoder, ids) for ids in encoded]
            yield pa.StructArray.from_arrays(
                [_to_list_array(encoded), decoded], ["token_ids", "decoded"]
            )

    use_small_batches(docs.sparkSession)
    return with_struct_fields(
        docs, arrow_udf(round_trip, "token_ids array<int>, decoded string")("text")
    )


def _encode(encoder: StreamEncoder, utf8: bytes) -> np.ndarray:
    text = utf8.decode(errors="replace")
    chunks = (
        encoder.feed(text[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(text))
        for start in range(0, len(text), CHUNK_SIZE)
    )
    return np.frombuffer(b"".join(chunks), np.int32)


def _decode(decoder: StreamDecoder, ids: np.ndarray) -> str:
    chunks = (
        decoder.feed(
            ids[start : start + CHUNK_SIZE].tolist(), start + CHUNK_SIZE >= len(ids)
        )
        for start in range(0, len(ids), CHUNK_SIZE)
    )
    return "".join(chunks)


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(ids) for ids in rows]).astype(np.int32),
        np.concatenate(rows),
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        spec["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added[option]
            for added in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normalizer, prefix space or word markers"
        )


@cache
def _code_ranges(character_class: str) -> CodeRanges:
    """Return a character class's code point ranges according to `tokenizers`, whose Unicode version differs from Python's."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    matching_chars = Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        all_chars
    )
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), np.uint32)
    return tuple(
        (int(span[0]), int(span[-1]))
        for span in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    )
