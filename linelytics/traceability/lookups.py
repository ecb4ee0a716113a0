"""Point lookups of pallets and reels in the reel-to-pallet map, without a full table scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.sql import is_in
from linelytics.operators.rows import Keys, filter_by_keys
from linelytics.session import materialize
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.traceability.reels import reel_pallet_map, compute_reel_pallet_ranges

BY_PALLET = "reels_by_pallet"
BY_REEL = "pallets_by_reel"


class Pallet(NamedTuple):
    """A pallet's composite key. Numbers restart for each supplier in a batch, and null counts as a distinct supplier."""

    batch_id: int
    supplier_no: str | None
    pallet_no: int

    @classmethod
    def parse(cls, text: str) -> "Pallet":
        """Parse `BATCH:SUPPLIER:NUMBER`, or `BATCH:NUMBER` for a pallet without a supplier."""
        batch_id, *supplier_parts, pallet_no = text.split(":")
        return cls(
            int(batch_id),
            ":".join(supplier_parts) if supplier_parts else None,
            int(pallet_no),
        )


PALLET_KEY_COLUMNS = Pallet._fields
Pallets = Sequence[Pallet] | DataFrame


@dataclass(frozen=True)
class ReelMap:
    """The reel-to-pallet map in two layouts, one for lookups by pallet and one for lookups by barcode."""

    by_pallet: DataFrame
    by_reel: DataFrame

    @classmethod
    def of(cls, source: Source, store: Store | None, plant: Plant) -> "ReelMap":
        """Load the map published in `store`, or fall back to deriving it lazily from the source's batches."""
        if store and store.table(BY_PALLET).exists():
            return cls.published_in(store)
        derived_map = reel_pallet_map(
            compute_reel_pallet_ranges(source.read("batch_records"), plant)
        )
        return cls(derived_map, derived_map)

    @classmethod
    def published_in(cls, store: Store) -> "ReelMap":
        """Load the map published in `store`. Raises an error if there is none."""
        return cls(store.read(BY_PALLET), store.read(BY_REEL))

    def publish(self, store: Store) -> None:
        """Write both layouts, each sorted by its lookup key.

        The secondary sort on the pallet key spreads a skewed barcode across tasks.
        """
        rows = materialize(self.by_pallet)
        store.write_all(
            **{
                BY_PALLET: rows.sort(*PALLET_KEY_COLUMNS),
                BY_REEL: rows.sort("supplier_barcode", *PALLET_KEY_COLUMNS),
            }
        )

    def of_pallets(self, pallets: Pallets) -> DataFrame:
        """Return the rows for the given pallets, reading only their batches."""
        pallet_keys = self.as_rows(pallets)
        return filter_by_keys(
            Keys.of(pallet_keys, "batch_id").select(self.by_pallet), pallet_keys
        )

    def as_rows(self, pallets: Pallets) -> DataFrame:
        if isinstance(pallets, DataFrame):
            return pallets.select(*PALLET_KEY_COLUMNS)
        schema = "batch_id bigint, supplier_no string, pallet_no bigint"
        return self.by_pallet.sparkSession.createDataFrame(list(pallets), schema)

    def of_barcodes(self, barcodes: Sequence[str]) -> DataFrame:
        return self.by_reel.where(is_in("supplier_barcode", barcodes))

    def of_reels(self, reels: DataFrame) -> DataFrame:
        """Return the rows for every non-null barcode in `reels`."""
        return Keys.of(
            reels.where("supplier_barcode IS NOT NULL"), "supplier_barcode"
        ).select(self.by_reel)
