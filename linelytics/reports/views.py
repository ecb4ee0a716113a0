"""Expose the staging and reporting models as views for SQL users and dashboards."""

from datetime import datetime

from linelytics.config import PLANT, Plant
from linelytics.reports.groups import group_daily_kpis
from linelytics.reports.runs import live_runs, production_runs
from linelytics.reports.scorecard import (
    product_volumes,
    weekly_scorecard,
    yield_variance,
)
from linelytics.sources.source import Source
from linelytics.traceability.reels import reel_pallet_map, compute_reel_pallet_ranges
from linelytics.warehouse.staging import Staging


def register_model_views(
    source: Source, as_of: datetime, plant: Plant = PLANT
) -> list[str]:
    """Register a temporary view per model and return their names. Views are evaluated lazily, when queried."""
    staging = Staging(source, plant)
    runs = production_runs(
        staging.batches, staging.transactions, staging.resends, plant
    )
    models = staging.models() | {
        "production_runs": runs,
        "live_production_runs": live_runs(
            runs, source.read("machine_state"), as_of, plant
        ),
        "group_daily_kpis": group_daily_kpis(runs, as_of, plant),
        "weekly_scorecard": weekly_scorecard(runs, plant),
        "yield_variance": yield_variance(runs, plant),
        "product_volumes": product_volumes(runs),
        "reel_pallet_map": reel_pallet_map(
            compute_reel_pallet_ranges(source.read("batch_records"), plant)
        ),
    }
    for name, model in models.items():
        model.createOrReplaceTempView(name)
    return list(models)
