"""Score toxicity by the log-likelihood ratio between a toxic and a non-toxic language model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, broadcast, col, exp, struct, xxhash64

from linelytics.functions.sql import to_columns
from linelytics.llm.corpus import with_struct_fields
from linelytics.llm.kneser_ney import (
    CLASSES,
    ClassCounts,
    ClassModels,
    SmoothingConfig,
    count_bigrams,
)
from linelytics.llm.workspace import Workspace

MAX_EXAMPLES_PER_CLASS = 50_000
# Ordered from the strongest smoothing, which suits a few toxic phrases in otherwise non-toxic text, to plain Kneser-Ney.
SMOOTHINGS = tuple(SmoothingConfig(sharing=sharing) for sharing in (64, 8, 1, 0))
# One in this many examples is initially held out to select the smoothing and calibrate margins on unseen text.
CALIBRATION_ONE_IN = 3
# Margins, in nats per word, are scaled linearly up to about this value and logarithmically beyond it.
MARGIN_SCALE = 0.02
# Smoothing configs whose total log losses are within this tolerance are tied, and the earlier one is selected.
LOSS_TOLERANCE = 3.0
L2_PENALTY = 0.1
CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic (0) and toxic (1) language models, and the logistic calibration that maps their margin to a score."""

    classes: ClassModels
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES_PER_CLASS,
    smoothings: Sequence[SmoothingConfig] = SMOOTHINGS,
) -> ToxicityModel:
    """Fit both language models on the full text of the documents that `labels` marks as `toxic` 1 or 0.

    At most `max_examples` documents per class are used, sampled by a hash of their ids. Null labels
    and labels without a matching document are ignored, and conflicting labels resolve to toxic.
    If either class has no examples, as with empty input, every text gets the same score. The
    `smoothings` are tried in order, stopping early once the holdout loss gets worse.
    """
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels_df = workspace.store(_sample_examples(labels, max_examples))
        examples_df = docs.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        partial_counts_df = count_bigrams(
            examples_df.selectExpr("text", "toxic + IF(set_aside, 2, 0) AS part")
        )
        part_sums = to_columns(
            *(f"sum(IF(part = {part}, n, 0)) AS part{part}" for part in range(4))
        )
        counts_df = workspace.store(
            partial_counts_df.groupBy("history", "word").agg(*part_sums)
        )

        train_counts = ClassCounts(
            counts_df.selectExpr("history", "word", "part0 AS n0", "part1 AS n1"),
            workspace,
        )
        best_loss = math.inf
        for smoothing in smoothings:
            holdout_df = train_counts.estimate(smoothing).with_margin(
                examples_df.where("set_aside")
            )
            histogram_df = holdout_df.groupBy(
                "toxic", F.round(_scale_margin(col("margin")), 2).alias("margin")
            ).count()
            *coefficients, loss = _fit_logistic(histogram_df.toArrow())
            if loss > best_loss + LOSS_TOLERANCE:
                break
            if loss < best_loss - LOSS_TOLERANCE:
                best_loss, best_smoothing, best_coefficients = (
                    loss,
                    smoothing,
                    coefficients,
                )
        full_counts = ClassCounts(
            counts_df.selectExpr(
                "history", "word", "part0 + part2 AS n0", "part1 + part3 AS n1"
            ),
            workspace,
        )
        return ToxicityModel(full_counts.estimate(best_smoothing), *best_coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `margin`, `score` and `predicted` columns, computed only from each document's full `text`.

    `margin` is the toxic minus the non-toxic log-likelihood per word, `score` is the calibrated
    probability of being toxic, and `predicted` is 1 when `score >= threshold`. Null texts and texts without
    words have a margin of 0. All rows are kept, including duplicates, and existing columns with these names
    are overwritten. Empty input gives empty output. There is no shuffle unless the model is too large to broadcast.
    """
    log_odds = model.intercept + model.slope * _scale_margin(col("margin"))
    score = 1 / (1 + exp(-log_odds))
    prediction = struct(
        score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
    return with_struct_fields(model.classes.with_margin(docs), prediction)


def _sample_examples(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_df = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        *to_columns("CAST(max(toxic) AS int) AS toxic")
    )
    non_toxic_df, toxic_df = (
        deduplicated_df.where(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in CLASSES
    )
    return non_toxic_df.union(toxic_df).selectExpr(
        "*", f"pmod(hash(doc_id), {CALIBRATION_ONE_IN}) = 0 AS set_aside"
    )


def _scale_margin(margin: Column) -> Column:
    return asinh(margin / MARGIN_SCALE)


def _fit_logistic(histogram: pa.Table) -> tuple[float, float, float]:
    """Fit a lightly L2-regularized logistic regression of `toxic` on `margin` and return `(intercept, slope, log_loss)`."""
    histogram = histogram.sort_by([("toxic", "ascending"), ("margin", "ascending")])
    labels, margins, counts = (
        histogram[name].to_numpy() for name in ("toxic", "margin", "count")
    )
    features = np.stack([np.ones(len(margins)), margins])
    weights = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        probabilities = (1 + np.tanh(weights @ features / 2)) / 2
        gradient = features @ (counts * (probabilities - labels)) + L2_PENALTY * weights
        hessian = (
            features * counts * probabilities * (1 - probabilities)
        ) @ features.T + L2_PENALTY * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        weights -= newton_step / max(1, np.abs(newton_step).max())
    weights[1] = max(weights[1], 0)
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (weights @ features))
    return float(weights[0]), float(weights[1]), float(loss)
