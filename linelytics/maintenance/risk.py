"""Train the breakdown model and score readings with it."""

import math
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linelytics.config import Plant
from linelytics.events.updates import filter_valid_rows
from linelytics.functions.clock import HOUR, window_start
from linelytics.functions.sql import to_columns, literal
from linelytics.sources.store import Store

FEATURES = ("running_hour", "heat_c", "vibration")
# Spark sorts NaN above infinity, so one comparison rules out both.
IS_SCORABLE = (
    "("
    + " AND ".join(f"abs({feature}) < double('inf')" for feature in FEATURES)
    + ") IS TRUE"
)

MIN_TRAINING_TASKS = 8
READINGS_PER_TASK = 250_000
MODEL_METADATA_KEY = "risk_model"


@dataclass(frozen=True)
class RiskSettings:
    """Test split fraction, random forest hyperparameters, and the risk percentage that triggers a maintenance alert."""

    test_share: float = 0.2
    seed: int = 42
    trees: int = 100
    max_depth: int = 6
    alert_pct: float = 70.0


DEFAULT_RISK_SETTINGS = RiskSettings()


class MissingModelError(ValueError):
    """Raised when there are readings to score but no model, because there was no training data."""


def split_readings(
    readings_df: DataFrame, settings: RiskSettings = DEFAULT_RISK_SETTINGS
) -> DataFrame:
    """Return scorable, labelled readings with a train/test `split_name` determined only by reading id and seed."""
    uniform_hash = f"xxhash64(reading_id, {literal(settings.seed)}) / pow(2, 64) + 0.5"
    valid_df = readings_df.where(f"{IS_SCORABLE} AND breakdown IN (0, 1)")
    return valid_df.selectExpr(
        "*",
        f"IF({uniform_hash} < {literal(settings.test_share)}, 'TEST', 'TRAIN') AS split_name",
    )


def train_model(
    readings_df: DataFrame, settings: RiskSettings = DEFAULT_RISK_SETTINGS
) -> RandomForestClassificationModel | None:
    """Fit a random forest on the TRAIN split, or return None if the split is empty.

    Bootstrap sampling depends on partition and row position, so the rows are first repartitioned
    and sorted by id. This makes training reproducible regardless of the input file layout.
    """
    train_df = split_readings(readings_df, settings).where("split_name = 'TRAIN'")
    row_count = train_df.count()
    if not row_count:
        return None
    num_partitions = max(MIN_TRAINING_TASKS, math.ceil(row_count / READINGS_PER_TASK))
    features_df = _with_features(
        train_df.repartition(num_partitions, "reading_id").sortWithinPartitions(
            "reading_id"
        )
    )
    # Declare both classes so that the model stays binary even if the training data has no breakdowns.
    labelled_df = features_df.withMetadata(
        "breakdown", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    classifier = RandomForestClassifier(
        labelCol="breakdown",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
    )
    return classifier.fit(labelled_df)


def _with_features(readings_df: DataFrame) -> DataFrame:
    feature_exprs = ", ".join(f"IF(scorable, {feature}, 0)" for feature in FEATURES)
    flagged_df = readings_df.selectExpr("*", f"{IS_SCORABLE} AS scorable")
    return flagged_df.withColumn(
        "features", array_to_vector(expr(f"array({feature_exprs})"))
    )


def score(
    model: RandomForestClassificationModel | None,
    readings_df: DataFrame,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> DataFrame:
    """Add a `scorable` flag and the breakdown `risk`, `risk_pct` and `risk_status`, which are null for unscorable rows.

    Raises `MissingModelError` if `model` is None and any reading is scorable.
    """
    if model is None:
        if not readings_df.where(IS_SCORABLE).isEmpty():
            raise MissingModelError(
                "Risks cannot be scored: no usable reading of the training split has a breakdown label"
            )
        null_exprs = (
            "double(NULL) AS risk",
            "double(NULL) AS risk_pct",
            "string(NULL) AS risk_status",
        )
        return readings_df.selectExpr("*", "false AS scorable", *null_exprs)
    predictions_df = model.transform(_with_features(readings_df))
    alert_threshold = literal(settings.alert_pct)
    return predictions_df.withColumn(
        "shares", vector_to_array(col("probability"))
    ).selectExpr(
        *readings_df.columns,
        "scorable",
        "IF(scorable, shares[1], NULL) AS risk",
        "bround(risk * 100, 1) AS risk_pct",
        f"CASE WHEN risk_pct >= {alert_threshold} THEN 'MAINTENANCE REQUIRED' WHEN scorable THEN 'OK' END AS risk_status",
    )


def latest_readings_per_shift(readings_df: DataFrame, plant: Plant) -> DataFrame:
    """Return the latest scorable reading and the number of scorable readings for each machine and shift."""
    latest_expr = f"max_by(struct(reading_id, {', '.join(FEATURES)}), struct(ts, reading_id)) AS latest"
    return (
        filter_valid_rows(readings_df.where(IS_SCORABLE))
        .groupBy(
            *to_columns(
                "machine",
                f"{window_start('ts', plant.shift_hours * HOUR)} AS shift_start",
            )
        )
        .agg(*to_columns("count(*) AS reading_count", latest_expr))
        .selectExpr("* EXCEPT (latest)", "latest.*")
    )


def save_model(model: RandomForestClassificationModel | None, store: Store) -> None:
    """Save `model` as the store's current model, keeping earlier versions. Does nothing if `model` is None."""
    if model is None:
        return
    model_dir = f"{MODEL_METADATA_KEY}/{uuid.uuid4().hex}"
    with store.transaction() as contents:
        model.save(f"{store.folder.path}/{model_dir}")
        contents["notes"][MODEL_METADATA_KEY] = model_dir


def load_model(store: Store) -> RandomForestClassificationModel | None:
    """Load the store's current model, or return None if it has none."""
    model_dir = store.contents()["notes"].get(MODEL_METADATA_KEY)
    return (
        RandomForestClassificationModel.load(f"{store.folder.path}/{model_dir}")
        if model_dir
        else None
    )
