"""Staging models: narrow, cleaned tables that join on the run key.

The warehouse models accept an `Extract`'s rows, either with their source types or as strings from a raw table.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import filter_valid_rows
from linelytics.functions.machines import run_key
from linelytics.functions.sql import literal, zero_fill_exprs
from linelytics.functions.text import parse_amount
from linelytics.quality.constraints import ModelConstraints
from linelytics.sources.source import Source
from linelytics.warehouse.extracts import (
    PRODUCTS,
    RECEIPTS,
    RESENDS,
    TRANSACTIONS,
    Extract,
)

MODELS = ("stage_batches", "stage_transactions", "stage_resends", "stage_receipts")
STAGING_RULES = {
    "stage_batches": ModelConstraints(
        not_null=("batch_id", "product_date", "machine", "scanned_briks"),
        unique=("batch_id",),
    ),
    "stage_receipts": ModelConstraints(not_null=("run_key",)),
    "stage_transactions": ModelConstraints(not_null=("received_no",)),
}
EVENT_LOG_RULES = {"stage_event_log": ModelConstraints(not_null=("logged_at",))}

_FILLER_COLUMNS = ("group_code", "machine_code", "filler_code")


class Staging:
    """Build staging models directly from a source, reading each table only when a model needs it."""

    def __init__(self, source: Source, plant: Plant):
        self.source, self.plant = source, plant

    def _extract(self, extract: Extract) -> DataFrame:
        return extract.select(self.source.read(extract.source))

    @cached_property
    def batches(self) -> DataFrame:
        return stage_batches(self.source.read("batch_records"), self.plant)

    @cached_property
    def transactions(self) -> DataFrame:
        return stage_transactions(
            self._extract(TRANSACTIONS), self._extract(PRODUCTS), self.plant
        )

    @cached_property
    def resends(self) -> DataFrame:
        return stage_resends(
            self._extract(RESENDS), self._extract(PRODUCTS), self.plant
        )

    @cached_property
    def receipts(self) -> DataFrame:
        return stage_receipts(self._extract(RECEIPTS), self.plant)

    def models(self, names: Iterable[str] = MODELS) -> dict[str, DataFrame]:
        return {name: getattr(self, name.removeprefix("stage_")) for name in names}


def stage_batches(batches: DataFrame, plant: Plant) -> DataFrame:
    """Select batches that have a date and a machine, and add their run key and filler waste."""
    return filter_valid_rows(batches.where("product_date IS NOT NULL")).selectExpr(
        "batch_id",
        f"{run_key()} AS run_key",
        "machine",
        "product_date",
        "product_id",
        "start_time",
        "end_time",
        "end_time_cip",
        "in_feed_mc",
        "out_feed_mc",
        f"in_feed_mc - out_feed_mc + IF(end_time IS NULL, {plant.open_batch_waste}, 0) AS waste_tba",
        "scanned_briks",
        *zero_fill_exprs(
            "downtime_count",
            "total_downtime_seconds",
            "de_downtime_count",
            "total_de_downtime_seconds",
        ),
    )


def stage_transactions(
    transactions: DataFrame, products: DataFrame, plant: Plant
) -> DataFrame:
    """Deduplicate inbound transactions, convert amounts to briks and derive the run key from the production date."""
    return _convert_to_briks(transactions, products, plant, "received_no").selectExpr(
        "received_no",
        "product_id",
        "production_date",
        "create_date",
        "amount AS in_carton_amount",
        *_FILLER_COLUMNS,
        "date(production_date) AS plan_production_date",
        f"{run_key('production_date', 'filler_code')} AS run_key",
        "briks AS total_briks_amount",
    )


def stage_resends(resends: DataFrame, products: DataFrame, plant: Plant) -> DataFrame:
    """Deduplicate resends, convert amounts to briks and derive run keys from the production and resend dates."""
    return _convert_to_briks(resends, products, plant).selectExpr(
        "product_id",
        "production_date",
        "create_date",
        "amount AS resend_amount",
        *_FILLER_COLUMNS,
        f"{run_key('production_date', 'filler_code')} AS recall_run_key",
        f"{run_key('create_date', 'filler_code')} AS resend_run_key",
        "briks AS resend_briks_amount",
    )


def stage_receipts(receipts: DataFrame, plant: Plant) -> DataFrame:
    """Return receipts with a run key derived from the planned production date."""
    return _exclude_virtual_filler(receipts, plant).selectExpr(
        "received_no",
        "product_id",
        *_cast_to_timestamps("production_date", "plan_production_date"),
        *_FILLER_COLUMNS,
        f"{run_key('plan_production_date', 'filler_code')} AS run_key",
    )


def stage_event_log(event_log: DataFrame) -> DataFrame:
    """Select the text and timestamp of audit log entries, dropping those with a null timestamp."""
    return event_log.where("logged_at IS NOT NULL").selectExpr("txt", "logged_at")


def _exclude_virtual_filler(df: DataFrame, plant: Plant) -> DataFrame:
    return df.where(f"filler_code <> {literal(plant.virtual_filler)}")


def _cast_to_timestamps(*columns: str) -> list[str]:
    return [f"timestamp({column}) AS {column}" for column in columns]


def _convert_to_briks(
    movements: DataFrame, products: DataFrame, plant: Plant, *id_cols: str
) -> DataFrame:
    """Deduplicate stock movements and add `briks`, the number of cases times the pack size.

    The product table is joined without a hint: Spark broadcasts it automatically as long as it is small enough.
    """
    columns = (
        *id_cols,
        "product_id",
        *_cast_to_timestamps("production_date", "create_date"),
        "amount",
        *_FILLER_COLUMNS,
    )
    pack_sizes = products.selectExpr(
        "product_id", f"{parse_amount('amount')} AS briks_per_case"
    )
    joined_df = (
        _exclude_virtual_filler(movements, plant)
        .selectExpr(*columns)
        .distinct()
        .join(pack_sizes, "product_id", "left")
    )
    return joined_df.selectExpr(
        "*", f"{parse_amount('amount')} * briks_per_case AS briks"
    )
