"""MinHash text fingerprints, LSH banding to find candidate near duplicates, and candidate verification."""

import hashlib
import math
import string
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linelytics.functions.sql import to_columns
from linelytics.llm.corpus import with_struct_fields
from linelytics.llm.text_arrays import (
    Ragged,
    hash_shingles,
    hash_words,
    map_texts,
    mix_hash64,
)
from linelytics.operators.rows import lookup

# Maximum probability that signature verification rejects a pair exactly at the similarity threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * 6).encode(),
)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters and the similarity threshold for near duplicates.

    A text is represented by its set of distinct shingles of `shingle_words` words, with A-Z lower-cased.
    A shorter text forms a single shingle, and a null or blank text is the empty set. The signature holds
    the set's minimum under each of `bands * band_rows` multiply-add-shift hash functions. Two texts
    are near duplicates if their Jaccard similarity is at least `min_percent` percent.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 25
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100"
            )

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    @property
    def band_miss(self) -> float:
        """The LSH false negative rate: the probability that a pair exactly at the threshold shares no band."""
        return (1 - (self.min_percent / 100) ** self.band_rows) ** self.bands

    @property
    def min_likeness(self) -> float:
        """The signature similarity cutoff that keeps false negatives within `SIGNATURE_FALSE_NEGATIVE_RATE`."""
        n, p = self.permutations, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return (
            next(
                k
                for k, probability in enumerate(binomial_cdf)
                if probability > SIGNATURE_FALSE_NEGATIVE_RATE
            )
            / n
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle count, a digest of the shingle set, and the signature (four bytes per hash)."""
        return map_texts(
            self._sketches,
            "n_shingles bigint, set_digest binary, signature binary",
            text,
        )

    def shingle_set(self, text: Column | str) -> Column:
        """Return the full shingle set as an array of 64-bit hashes."""
        return map_texts(self._set_arrays, "array<bigint>", text)

    def likeness(self, left: str, right: str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching MinHash values in two signature columns."""
        match_predicate = f"at -> substring({left}, at, 4) = substring({right}, at, 4)"
        return expr(
            f"size(filter(sequence(1, {4 * self.permutations}, 4), {match_predicate})) / {self.permutations}"
        )

    def _sets(self, texts: list[bytes]) -> Ragged:
        return hash_shingles(
            hash_words([text.translate(_ASCII_NORMALIZATION_TABLE) for text in texts]),
            self.shingle_words,
        )

    def _set_arrays(self, texts: list[bytes]) -> pa.Array:
        shingle_sets = self._sets(texts)
        return pa.ListArray.from_arrays(
            shingle_sets.offsets.astype(np.int32), shingle_sets.values.view(np.int64)
        )

    def _sketches(self, texts: list[bytes]) -> pa.Array:
        shingle_sets = self._sets(texts)
        digests = [
            hashlib.blake2b(row, digest_size=16).digest() for row in shingle_sets.rows()
        ]
        signatures = [row.tobytes() for row in self._minima(shingle_sets)]
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, digests, signatures],
            ["n_shingles", "set_digest", "signature"],
        )

    def _minima(self, shingle_sets: Ragged) -> np.ndarray:
        coefficients = mix_hash64(
            mix_hash64(np.arange(1, 2 * self.permutations + 1, dtype=np.uint64))
            + np.uint64(self.seed)
        )
        keys = shingle_sets.values >> 32
        start_offsets = shingle_sets.firsts()
        is_nonempty = shingle_sets.sizes > 0
        min_hashes = np.full(
            (self.permutations, len(is_nonempty)), np.iinfo(np.uint64).max, np.uint64
        )
        hashes = np.empty_like(keys)
        for row, (multiplier, addend) in zip(min_hashes, coefficients.reshape(-1, 2)):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            row[is_nonempty] = np.minimum.reduceat(hashes, start_offsets)
        return (min_hashes.T >> 32).astype(">u4")


def with_fingerprints(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add `n_shingles`, `set_digest` and `signature` columns computed from the full `text`, without a shuffle.

    All rows are kept, including duplicates, and existing columns with those names are replaced. Equal
    texts get equal values. Null and blank texts have no shingles and share a signature with all bits set.
    Empty input produces an empty result.
    """
    return with_struct_fields(docs, minhash.sketch("text"))


def find_shared_buckets(sketches: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return `(bucket, doc_id, anchor, members)` for each document in an LSH bucket with more than one member.

    A bucket's anchor is its smallest `doc_id`. No pairs are generated, and a skewed bucket is counted
    map-side and spread over several tasks by the join.
    """
    band_bytes = 4 * minhash.band_rows
    band_offsets = (
        f"explode(sequence(1, {band_bytes * minhash.bands}, {band_bytes})) AS at"
    )
    bands = sketches.selectExpr("doc_id", "signature", band_offsets).selectExpr(
        f"xxhash64(at, substring(signature, at, {band_bytes})) AS bucket", "doc_id"
    )
    buckets = bands.groupBy("bucket").agg(
        *to_columns("min(doc_id) AS anchor", "count(*) AS members")
    )
    return lookup(bands, buckets.where("members > 1"), ["bucket"])


def verify_signatures(
    pairs: DataFrame, sketches: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the pairs `(a, b)` whose signatures are similar enough for them to be near duplicates."""
    signature_pairs = _join_pair_values(pairs, sketches, "signature")
    return signature_pairs.where(
        minhash.likeness("signature_a", "signature_b") >= minhash.min_likeness
    ).select("a", "b")


def verify_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the pairs `(a, b)` whose exact Jaccard similarity meets the threshold, given `(doc_id, shingles)` rows."""
    percent = minhash.min_percent
    intersection_size = "CAST(size(array_intersect(shingles_a, shingles_b)) AS bigint)"
    meets_threshold = f"{100 + percent} * {intersection_size} >= {percent}L * size(shingles_a) + {percent}L * size(shingles_b)"
    return (
        _join_pair_values(pairs, shingle_sets, "shingles")
        .where(meets_threshold)
        .select("a", "b")
    )


def _join_pair_values(
    pairs: DataFrame, doc_values: DataFrame, column: str
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            doc_values.selectExpr(f"doc_id AS {side}", f"{column} AS {column}_{side}"),
            side,
        )
    return pairs
