"""Extract definitions: the columns and filters applied to each warehouse source table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from linelytics.functions.text import format_timestamp


@dataclass(frozen=True)
class Extract:
    """Definition of an ingest job. Without a `watermark` column, its raw table is overwritten on every cycle."""

    name: str
    source: str
    columns: tuple[str, ...]
    condition: str = "true"
    # Limits how much history is loaded when there is no stored watermark.
    first_load_condition: str = "true"
    watermark: str | None = None

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    def select(self, df: DataFrame, first_load: bool = True) -> DataFrame:
        """Filter `df` and select the extract's columns, preserving their data types."""
        filtered_df = df.where(self.condition).where(
            self.first_load_condition if first_load else "true"
        )
        return filtered_df.selectExpr(*self.columns)


_FILLER_COLUMNS = (
    "group_code",
    "machine_code",
    "concat(group_code, machine_code) AS filler_code",
)

TRANSACTIONS = Extract(
    "transactions",
    "wms_transactions",
    (
        "received_no",
        "product_id",
        "production_date",
        "in_carton_amount AS amount",
        "create_date",
        *_FILLER_COLUMNS,
    ),
    condition="transaction_type_id = '1'",
    first_load_condition="production_date > '2025-12-31'",
    watermark="create_date",
)
RESENDS = Extract(
    "resends",
    "wms_resends",
    (
        "product_id",
        "production_date",
        "first_amount_carton AS amount",
        "create_date",
        *_FILLER_COLUMNS,
    ),
    condition="tag_type = 1 AND production_date >= '2026-01-01'",
    watermark="create_date",
)
RECEIPTS = Extract(
    "receipts",
    "wms_receipts",
    (
        "received_no",
        "product_id",
        "production_date",
        *_FILLER_COLUMNS,
        "plan_production_date",
    ),
    condition="plan_production_date IS NOT NULL",
)
PRODUCTS = Extract("products", "wms_products", ("product_id", "numbit AS amount"))

EXTRACTS = {
    extract.name: extract for extract in (TRANSACTIONS, RESENDS, RECEIPTS, PRODUCTS)
}


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string so that no source value can fail the write to a raw table."""
    cast_exprs = {
        name: format_timestamp(name) if dtype == "timestamp" else f"string({name})"
        for name, dtype in df.dtypes
    }
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in cast_exprs.items()))
