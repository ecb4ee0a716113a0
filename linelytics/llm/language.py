"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed character n-grams. A text is split into short spans, each
assumed to be monolingual, and expectation-maximisation (EM) estimates the language proportions from the
span likelihoods. Languages are selected greedily for as long as each one improves the log-likelihood
by more than a penalty. A uniform background component absorbs spans that match no trained language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linelytics.llm.corpus import unique_column_name, with_struct_fields
from linelytics.llm.text_arrays import (
    Ragged,
    ragged_indices,
    letter_code_points,
    map_texts,
    sizes_to_offsets,
    runs,
    use_small_batches,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Maximum number of languages a task holds as dense bucket arrays at once. The rest stay sparse.
MAX_DENSE_LANGUAGES = 32
# Approximate number of (span, language) pairs scored per group of texts.
GROUP_CELLS = 2_000_000
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
SMOOTHING = 0.05
SPAN_CHARS = 32
EM_STEPS = 8
# Cap on the log-likelihood ratio that a single span can contribute against a language, in nats.
MAX_SPAN_EVIDENCE = 30.0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_TYPE = "lang_pred string, score double, proportions map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Observed n-gram buckets for each language and their log probability ratios against the background."""

    languages: tuple[str, ...]
    buckets: tuple[np.ndarray, ...]
    log_ratios: tuple[np.ndarray, ...]

    def rows(self) -> Iterator[np.ndarray]:
        """Yield a dense array of per-bucket log ratios for each language."""
        yield from self._first_rows
        yield from map(self._row, range(MAX_DENSE_LANGUAGES, len(self.languages)))

    @cached_property
    def _first_rows(self) -> list[np.ndarray]:
        return [
            self._row(number)
            for number in range(min(MAX_DENSE_LANGUAGES, len(self.languages)))
        ]

    def _row(self, number: int) -> np.ndarray:
        row = np.full(NUM_BUCKETS + 1, np.log(SMOOTHING), np.float32)
        row[self.buckets[number]] = self.log_ratios[number]
        # N-grams that would run past the end of a text map to this sentinel bucket, which favours no language.
        row[NUM_BUCKETS] = 0
        return row


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of the full `text` of every row with a non-null `lang`.

    Supports any number of languages and uses at most 1 MiB per language, regardless of input size.
    Empty input produces a model with no languages.
    """
    use_small_batches(labelled.sparkSession)
    examples = labelled.where("lang IS NOT NULL").select("lang", "text")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket int, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = (
        totals.group_by("lang")
        .aggregate([("bucket", "list"), ("n", "list")])
        .sort_by("lang")
    )
    buckets, counts = (
        [row.values.to_numpy() for row in languages[name]]
        for name in ("bucket_list", "n_list")
    )
    log_ratios = (
        np.log((1 - SMOOTHING) * NUM_BUCKETS * n / n.sum() + SMOOTHING).astype(
            np.float32
        )
        for n in counts
    )
    return LanguageModel(
        tuple(languages["lang"].to_pylist()), tuple(buckets), tuple(log_ratios)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `proportions`, computed per row from the full `text` without a shuffle.

    `proportions` maps each detected language to its share of the document. Each additional language must
    improve the log-likelihood by `penalty` times the log of the text length. `lang_pred` is the language
    with the largest share, with ties broken by likelihood and then by name. `score` is its share times the
    probability that this portion of the text is in that language rather than another.

    Null texts and texts with no letters get `und` and a score of 0, as does every text if the model
    has no languages. All rows are preserved, including duplicates, and existing columns with the output
    names are overwritten. Empty input produces an empty result.
    """
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: _identify_batch(texts, model, penalty), _RESULT_TYPE, "text"
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65, penalty: float = 4.0
) -> DataFrame:
    """Keep rows with a language score of at least `min_score`, filling null `lang` values with the prediction.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    result_col = unique_column_name(docs, "language")
    scored = docs.withColumn(
        result_col,
        map_texts(
            lambda texts: _identify_batch(texts, model, penalty), _RESULT_TYPE, "text"
        ),
    )
    accepted = scored.where(
        f"{result_col}.score >= {min_score!r}D AND {result_col}.lang_pred <> '{UNDETERMINED}'"
    )
    return accepted.withColumn(
        "lang", expr(f"coalesce(lang, {result_col}.lang_pred)")
    ).drop(result_col)


def _hash_ngrams(codes: Ragged) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram starting at each position."""
    hashes = np.zeros(len(codes.values), np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ np.roll(codes.values, 1 - length)
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - BUCKET_BITS)).astype(np.intp)
        for from_end in range(1, length):
            buckets[np.maximum(codes.offsets[1:] - from_end, codes.offsets[:-1])] = (
                NUM_BUCKETS
            )
        yield buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}

    def flush_counts(language: str) -> pa.RecordBatch:
        (bucket,) = np.nonzero(row := counts.pop(language)[:NUM_BUCKETS])
        labels = pa.repeat(language, len(bucket))
        return pa.record_batch(
            {"lang": labels, "bucket": bucket.astype(np.int32), "n": row[bucket]}
        )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if language not in counts and len(counts) == MAX_DENSE_LANGUAGES:
                yield flush_counts(next(reversed(counts)))
            row = counts.setdefault(language, np.zeros(NUM_BUCKETS + 1, np.int64))
            for texts in runs(batch["text"].filter(pc.equal(batch["lang"], language))):
                for buckets in _hash_ngrams(letter_code_points(texts)):
                    row += np.bincount(buckets, minlength=NUM_BUCKETS + 1)
    yield from map(flush_counts, list(counts))


class _TextSpans:
    """Span likelihoods for a batch of texts, with one row per language and a final row for the background."""

    def __init__(self, codes: Ragged, model: LanguageModel):
        self.counts = np.maximum(codes.sizes // SPAN_CHARS, 1)
        text_idx, span_idx = ragged_indices(self.counts)
        starts = (
            codes.offsets[text_idx]
            + span_idx * codes.sizes[text_idx] // self.counts[text_idx]
        )
        ngrams = list(_hash_ngrams(codes))
        log_scores = np.zeros((len(model.languages) + 1, len(starts)))
        for row, log_ratios in zip(log_scores, model.rows()):
            # Average over n-gram lengths, since they all cover the same characters.
            row[:] = (
                np.add.reduceat(
                    sum(log_ratios.take(buckets) for buckets in ngrams), starts
                )
                / MAX_NGRAM_LENGTH
            )
        self.log_likelihoods = np.maximum(
            log_scores - log_scores.max(axis=0), -MAX_SPAN_EVIDENCE
        )
        self.likelihoods = np.exp(self.log_likelihoods)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1], axis=-1)

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(proportions, self.counts, axis=1)

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in `language_mask` and return each text's proportions and log-likelihood."""
        proportions = language_mask / language_mask.sum(axis=0)
        for _ in range(EM_STEPS):
            joint = self.joint(proportions)
            proportions = self.per_text(joint / joint.sum(axis=0)) / self.counts
        return proportions, self.per_text(np.log(self.joint(proportions).sum(axis=0)))


def _select_mixtures(spans: _TextSpans, penalties: np.ndarray) -> np.ndarray:
    """Start from each text's best single language and add the next largest while the gain exceeds the penalty."""
    monolingual_loglik = spans.per_text(spans.log_likelihoods)
    language_idx = np.arange(len(monolingual_loglik))[:, None]
    selected = language_idx == monolingual_loglik.argmax(axis=0)
    proportions = selected.astype(float)
    best_loglik = monolingual_loglik.max(axis=0)
    full_proportions, full_loglik = spans.fit(np.ones_like(selected))
    active = full_loglik - best_loglik > penalties
    while active.any():
        selected = selected | (
            language_idx == np.where(selected, -1, full_proportions).argmax(axis=0)
        )
        trial_proportions, trial_loglik = spans.fit(selected)
        active &= trial_loglik - best_loglik > penalties
        proportions = np.where(active, trial_proportions, proportions)
        best_loglik = np.where(active, trial_loglik, best_loglik)
        active &= full_loglik - best_loglik > penalties
    return proportions


def _compute_confidence(
    spans: _TextSpans, proportions: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each text's predicted language, given the spans assigned to it."""
    joint = spans.joint(proportions)
    responsibilities = joint[
        np.repeat(predictions, spans.counts), np.arange(joint.shape[1])
    ] / joint.sum(axis=0)
    weighted_loglik = spans.per_text(spans.log_likelihoods * responsibilities)
    odds = np.exp(weighted_loglik - weighted_loglik.max(axis=0))
    return odds[predictions, np.arange(len(predictions))] / odds.sum(axis=0)


def _identify_batch(
    texts: list[bytes], model: LanguageModel, penalty: float
) -> pa.Array:
    cumulative_cells = np.cumsum([len(text) // SPAN_CHARS + 1 for text in texts]) * len(
        model.languages
    )
    boundaries = [
        0,
        *np.flatnonzero(np.diff(cumulative_cells // GROUP_CELLS)) + 1,
        len(texts),
    ]
    return pa.concat_arrays(
        [
            _identify_group(texts[start:stop], model, penalty)
            for start, stop in pairwise(boundaries)
        ]
    )


def _identify_group(
    texts: list[bytes], model: LanguageModel, penalty: float
) -> pa.Array:
    codes = letter_code_points(texts)
    spans = _TextSpans(codes, model)
    proportions = _select_mixtures(spans, penalty * np.log1p(codes.sizes))
    has_letter = np.array(
        [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
    )
    language_shares = proportions[:-1] * has_letter

    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        best = np.lexsort(
            [-spans.per_text(spans.log_likelihoods[:-1]), -language_shares], axis=0
        )[0]
        scores = np.minimum(
            language_shares.max(axis=0) * _compute_confidence(spans, proportions, best),
            1,
        )
        predictions[has_letter] = best[has_letter]
    text_idx, language_idx = np.nonzero(language_shares.T)
    entry_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    share_maps = pa.MapArray.from_arrays(
        entry_offsets,
        labels.take(language_idx),
        language_shares[language_idx, text_idx],
    )
    return pa.StructArray.from_arrays(
        [labels.take(predictions), scores, share_maps],
        ["lang_pred", "score", "proportions"],
    )
