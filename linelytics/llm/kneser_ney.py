"""Interpolated Kneser-Ney word bigram models for two text classes, with a shared backoff distribution.

For class c, with the discounts D defined by `SmoothingConfig`:

    P_c(w | h) = (count_c(h, w) - D)+ / count_c(h)   + rest_c(h) * P_c(w)
    P_c(w)     = (contexts_c(w) - D)+ / contexts_c   + rest_c    * P_shared(w)

`contexts_c(w)` is the continuation count: the number of distinct words that precede w. A word's shared
count is the mass discounted from it across both classes. An unseen word has a shared count of 1.

Model size is unbounded: every n-gram with a positive discounted count in either class is stored.
For all other words `P_shared` cancels out of the likelihood ratio, so they share one default entry.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, sha2, unhex

from linelytics.functions.sql import to_columns, literal
from linelytics.llm.corpus import unique_column_name
from linelytics.llm.text_arrays import (
    Ragged,
    ragged_indices,
    hash_words,
    letter_code_points,
    map_texts,
    runs,
    use_small_batches,
)
from linelytics.llm.workspace import Workspace
from linelytics.operators.rows import lookup
from linelytics.session import materialize

CLASSES = (0, 1)
START_OF_TEXT = 0
# Pseudocount added when predicting one class's count from the other's, so unseen n-grams get a nonzero rate.
PRIOR_COUNT = 0.25
# Models with up to this many entries are broadcast. Larger ones are joined to the texts' bigrams.
MAX_BROADCAST_ENTRIES = 1_000_000


@dataclass(frozen=True)
class SmoothingConfig:
    """Controls how much of an n-gram's count is moved to the backoff. Defaults to standard Kneser-Ney.

    Each count is reduced by the absolute `discount` plus `sharing` times the count predicted by the other
    class's rate, so that sampling noise between the two training sets cancels out of the likelihood ratio.
    """

    discount: float = 0.75
    sharing: float = 0.0

    def __post_init__(self):
        if self.discount <= 0 or self.sharing < 0:
            raise ValueError(
                f"{self} needs a positive discount and no negative sharing"
            )

    def kept(self, totals: tuple[int, int]) -> list[str]:
        """Return SQL for `kept0` and `kept1`, the discounted `n0` and `n1`. Both are 0 if either class is empty."""
        if not all(totals):
            return [f"0D AS kept{label}" for label in CLASSES]
        shared_exprs = (
            f"{literal(self.sharing * totals[c] / totals[1 - c])} * (n{1 - c} + {PRIOR_COUNT}D)"
            for c in CLASSES
        )
        return [
            f"greatest(n{c} - {self.discount}D - {shared}, 0) AS kept{c}"
            for c, shared in zip(CLASSES, shared_exprs)
        ]


@dataclass(frozen=True)
class _BackoffLevel:
    """A lookup table from `keys` to one value per class, with defaults for missing keys."""

    table: DataFrame
    keys: tuple[str, ...]
    stem: str
    defaults: tuple[float, float]

    def value(self, label: int) -> str:
        return f"coalesce({self.stem}{label}, {literal(self.defaults[label])})"

    def collect(self) -> tuple[pd.Index, np.ndarray]:
        rows = self.table.toArrow()
        keys = [rows[name].to_numpy() for name in self.keys]
        values = [
            np.append(rows[f"{self.stem}{label}"].to_numpy(), self.defaults[label])
            for label in CLASSES
        ]
        return pd.Index(
            _pack_bigram_keys(*keys) if len(keys) > 1 else keys[0]
        ), np.stack(values)


@dataclass(frozen=True)
class LocalModels:
    """In-memory copy of the three `ClassModels` levels, each with its defaults in the last column."""

    levels: tuple[tuple[pd.Index, np.ndarray], ...]

    def probabilities(self, histories: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return `P_c(word | history)` with one row per class."""
        lookups = zip(
            self.levels, (_pack_bigram_keys(histories, words), histories, words)
        )
        bigram_prob, backoff, unigram_prob = (
            values.take(index.get_indexer(keys), axis=1)
            for (index, values), keys in lookups
        )
        return bigram_prob + backoff * unigram_prob

    def margins(self, texts: list[bytes]) -> pa.Array:
        histories, words = word_ids(texts)
        non_toxic, toxic = np.log(self.probabilities(histories, words.values))
        return pa.array(
            np.bincount(ragged_indices(words.sizes)[0], toxic - non_toxic, len(texts))
            / np.maximum(words.sizes, 1)
        )


@dataclass(frozen=True)
class ClassModels:
    """Discounted bigram probabilities, backoff weights and unigram probabilities for both classes."""

    levels: tuple[_BackoffLevel, _BackoffLevel, _BackoffLevel]

    @cached_property
    def local(self) -> LocalModels | None:
        """The models collected to the driver, or None if they are too large to broadcast."""
        if sum(level.table.count() for level in self.levels) > MAX_BROADCAST_ENTRIES:
            return None
        return LocalModels(tuple(level.collect() for level in self.levels))

    def with_margin(self, docs: DataFrame) -> DataFrame:
        """Add `margin`, the per-word log-likelihood ratio of class 1 to class 0, or 0 if `text` has no words."""
        if self.local:
            return docs.withColumn(
                "margin", map_texts(self.local.margins, "double", "text")
            )
        key_col = unique_column_name(docs, "digest")
        margin_col = unique_column_name(docs, "margin")
        keyed = docs.withColumn(key_col, unhex(sha2("text", 256)))
        bigrams = map_texts(
            _extract_bigrams, "array<struct<history: int, word: int>>", "text"
        ).alias("bigrams")
        exploded = keyed.select(key_col, bigrams).selectExpr(key_col, "inline(bigrams)")
        for level in self.levels:
            exploded = exploded.join(level.table, list(level.keys), "left")
        non_toxic, toxic = (
            "ln({} + {} * {})".format(*(level.value(c) for level in self.levels))
            for c in CLASSES
        )
        scored = lookup(
            keyed,
            exploded.groupBy(key_col).agg(
                *to_columns(f"avg({toxic} - {non_toxic}) AS {margin_col}")
            ),
            [key_col],
            "left",
        )
        return scored.withColumn("margin", coalesce(margin_col, lit(0.0))).drop(
            key_col, margin_col
        )


class ClassCounts:
    """Stored per-class bigram counts `(history, word, n0, n1)`, aggregated once and reused for any smoothing config."""

    def __init__(self, bigrams: DataFrame, workspace: Workspace):
        # Each bigram adds 1 to its word's continuation count and its frequency to its history's total.
        as_word = "struct(word, least(n0, 1L) AS n0, least(n1, 1L) AS n1, 0L AS uses0, 0L AS uses1)"
        as_history = (
            "struct(history AS word, 0L AS n0, 0L AS n1, n0 AS uses0, n1 AS uses1)"
        )
        sums = to_columns(
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("n0", "n1", "uses0", "uses1")
            )
        )
        exploded = bigrams.selectExpr(f"inline(array({as_word}, {as_history}))")
        self._bigrams = bigrams
        self._words = workspace.store(exploded.groupBy("word").agg(*sums))
        totals = self._words.agg(*sums).first()
        self._contexts = totals[:2]
        self._uses = totals[2:]

    def estimate(self, smoothing: SmoothingConfig) -> ClassModels:
        """Estimate both models, materialized so they remain valid after the workspace is closed."""
        discounted = self._bigrams.selectExpr(
            "history", "word", *smoothing.kept(self._uses)
        ).where("kept0 + kept1 > 0")
        with_totals = discounted.join(
            self._words.selectExpr("word AS history", "uses0", "uses1"), "history"
        )
        prob_exprs = (
            f"kept{label} / greatest(uses{label}, 1) AS own{label}" for label in CLASSES
        )
        bigrams = materialize(
            with_totals.selectExpr("history", "word", *prob_exprs).hint("rebalance")
        )
        backoff = bigrams.groupBy("history").agg(
            *to_columns(*(f"1 - sum(own{c}) AS rest{c}" for c in CLASSES))
        )
        return ClassModels(
            (
                _BackoffLevel(bigrams, ("history", "word"), "own", (0.0, 0.0)),
                _BackoffLevel(backoff, ("history",), "rest", (1.0, 1.0)),
                self._word_level(smoothing, bigrams),
            )
        )

    def _word_level(
        self, smoothing: SmoothingConfig, bigrams: DataFrame
    ) -> _BackoffLevel:
        words = self._words.selectExpr(
            "word", *smoothing.kept(self._contexts), "n0 + n1 - kept0 - kept1 AS shared"
        )
        *discounted_totals, shared_total = words.selectExpr(
            *(f"coalesce(sum({name}), 0)" for name in words.columns[1:])
        ).first()
        contexts = [max(total, 1) for total in self._contexts]
        # Probability mass per unit of shared count, for each class.
        unit_mass = [
            (1 - discounted_totals[label] / contexts[label]) / (shared_total + 1)
            for label in CLASSES
        ]
        bigram_only_words = words.where("kept0 + kept1 = 0").join(
            bigrams, "word", "left_semi"
        )
        vocab = materialize(
            words.where("kept0 + kept1 > 0").union(bigram_only_words).hint("rebalance")
        )
        oov_count = (
            shared_total + 1 - vocab.selectExpr("coalesce(sum(shared), 0)").first()[0]
        )
        prob_exprs = (
            f"kept{c} / {contexts[c]} + {literal(unit_mass[c])} * shared AS alone{c}"
            for c in CLASSES
        )
        return _BackoffLevel(
            vocab.selectExpr("word", *prob_exprs),
            ("word",),
            "alone",
            (unit_mass[0] * oov_count, unit_mass[1] * oov_count),
        )


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, Ragged]:
    """Tokenize texts into lowercase letter sequences and return 32-bit ids as `(preceding word ids, word ids)`."""
    hashed = hash_words(
        [
            row.tobytes().decode("utf-32-le").encode()
            for row in letter_code_points(texts).rows()
        ]
    )
    words = Ragged(hashed.values.astype(np.int32), hashed.offsets)
    histories = np.roll(words.values, 1)
    histories[words.firsts()] = START_OF_TEXT
    return histories, words


def count_bigrams(examples: DataFrame) -> DataFrame:
    """Return partial bigram counts `(history, word, part, n)`, grouped by the small integer column `part`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["part"].unique():
                ids = map(
                    word_ids, runs(batch["text"].filter(pc.equal(batch["part"], part)))
                )
                bigrams = np.concatenate(
                    [
                        _pack_bigram_keys(histories, words.values)
                        for histories, words in ids
                    ]
                )
                keys, counts = np.unique(bigrams, return_counts=True)
                history, word, n = (
                    column.astype(np.int32) for column in (keys >> 32, keys, counts)
                )
                yield pa.record_batch(
                    {
                        "history": history,
                        "word": word,
                        "part": pa.repeat(part, len(n)),
                        "n": n,
                    }
                )

    use_small_batches(examples.sparkSession)
    return examples.select("part", "text").mapInArrow(
        count_partition, "history int, word int, part int, n int"
    )


def _pack_bigram_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (histories.astype(np.int64) << 32) | words.view(np.uint32)


def _extract_bigrams(texts: list[bytes]) -> pa.Array:
    histories, words = word_ids(texts)
    bigrams = pa.StructArray.from_arrays([histories, words.values], ["history", "word"])
    return pa.ListArray.from_arrays(words.offsets.astype(np.int32), bigrams)
