"""Jobs that train, evaluate and apply the breakdown model."""

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant
from linelytics.functions.machines import normalize_machine_name
from linelytics.functions.sql import to_columns
from linelytics.maintenance import evaluation, risk
from linelytics.maintenance.risk import DEFAULT_RISK_SETTINGS, RiskSettings
from linelytics.session import run_concurrently
from linelytics.sources.layouts import monthly_partition
from linelytics.sources.source import Source
from linelytics.sources.store import Store


def risk_holdout_split(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> DataFrame:
    """Return the train/test split of usable readings, with the overall count and breakdown rate.

    The split depends only on the reading ID, so adding data never moves test readings into training.
    """
    split_df = risk.split_readings(
        Source(spark, source_dir).read("sensor_readings"), settings
    )
    overall_stats = split_df.agg(
        *to_columns(
            "struct(count(*) AS usable_count, avg(breakdown) AS breakdown_rate)"
        )
    ).scalar()
    return split_df.withColumn("overall", overall_stats).selectExpr(
        "reading_id", "split_name", "breakdown", "overall.*"
    )


def risk_feature_importance(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> DataFrame:
    """Rank the three sensor signals by feature importance."""
    readings_df = Source(spark, source_dir).read("sensor_readings")
    return evaluation.feature_importance(spark, risk.train_model(readings_df, settings))


def risk_model_evaluation(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> DataFrame:
    """Compute the model's confusion matrix, precision, recall, F1 and accuracy on the test set."""
    readings_df = Source(spark, source_dir).read("sensor_readings")
    test_df = risk.split_readings(readings_df, settings).where("split_name = 'TEST'")
    return evaluation.classification_report(
        risk.score(risk.train_model(readings_df, settings), test_df, settings)
    )


def breakdown_risk_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
) -> DataFrame:
    """Train the model and assign each reading a risk score and status. Saves the model and `risk_scores`."""
    readings_df = Source(spark, source_dir).read("sensor_readings")
    store = Store(spark, output_dir)
    model = risk.train_model(readings_df, settings)
    scores_df = risk.score(model, readings_df, settings).selectExpr(
        "reading_id",
        f"{normalize_machine_name()} AS machine",
        "scorable",
        "risk_pct",
        "risk_status",
    )
    with store.transaction():
        run_concurrently(
            spark,
            lambda: risk.save_model(model, store),
            lambda: store.write("risk_scores", scores_df),
        )
    return store.read("risk_scores")


def maintenance_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RiskSettings = DEFAULT_RISK_SETTINGS,
    plant: Plant = PLANT,
) -> DataFrame:
    """Score each machine once per shift and upsert `maintenance_alerts`.

    Uses the model saved in `output_dir`, training and saving one first if none exists. If training
    is needed and there are readings to score but no training data, the job fails and saves nothing.
    """
    readings_df = Source(spark, source_dir).read("sensor_readings")
    store = Store(spark, output_dir)
    model = risk.load_model(store)
    if model is None:
        risk.save_model(risk.train_model(readings_df, settings), store)
        model = risk.load_model(store)
    alerts_df = risk.score(
        model, risk.latest_readings_per_shift(readings_df, plant), settings
    ).selectExpr(
        "machine",
        "shift_start",
        "reading_count",
        "reading_id",
        "risk_pct",
        "risk_status",
    )
    return store.table("maintenance_alerts", monthly_partition("shift_start")).upsert(
        alerts_df, ["machine", "shift_start"]
    )
