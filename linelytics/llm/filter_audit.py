"""Measure the overlap between corpus filters: what each one removes under every possible ordering.

Each document gets a bitmask with one bit set per filter it fails. Document counts per part and mask
are enough to evaluate every ordering, so the stream only accumulates those counts. The duplicate
filter is stateful: a document becomes a duplicate when the same text arrives later with a smaller
id, and its previous mask is then retracted.
"""

import math
import string
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from linelytics.functions.sql import to_columns, sum_exprs
from linelytics.llm.corpus import with_struct_fields
from linelytics.llm.first_copies import stream_counter_deltas
from linelytics.llm.text_arrays import map_texts, use_small_batches
from linelytics.sources.store import Store
from linelytics.streaming.increments import AVAILABLE_NOW, process_micro_batches

# The report has one row per step of every ordering, which is 4,320 rows per part at this limit.
MAX_FILTERS = 6
TEXTS_PER_STATE_KEY = 256
MIN_STATE_KEYS_PER_PARTITION = 4
TEXT_METRICS = ("words", "distinct_words", "capitals")

_NON_UPPERCASE_BYTES = bytes(set(range(256)) - set(string.ascii_uppercase.encode()))


@dataclass(frozen=True)
class FilterConfig:
    """Conditions under which a document fails, labelled from A. The duplicate filter takes the next letter.

    Each condition is a SQL predicate over `text` and the `TEXT_METRICS` columns; a null result passes.
    Words are split on ASCII whitespace, and capitals are A-Z. A document is a duplicate if one with a
    smaller `doc_id` has identical text, whether or not that document passes the other filters.
    """

    conditions: tuple[str, ...] = (
        "words < 50",
        "100 * distinct_words < 65 * words",
        "100 * capitals > 5L * length(text)",
        "text RLIKE '[#$%&*|]'",
    )

    def __post_init__(self):
        if len(self.conditions) >= MAX_FILTERS:
            raise ValueError(
                f"The orders of more than {MAX_FILTERS} filters are too many to list"
            )

    @property
    def bits(self) -> dict[str, int]:
        return {
            string.ascii_uppercase[index]: 1 << index
            for index in range(len(self.conditions) + 1)
        }


def audit_filters(
    docs_stream: DataFrame,
    labels: DataFrame,
    expected_documents: int,
    filters: FilterConfig = FilterConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Process all data available in `docs_stream` and return the `build_interaction_report` result per `source`.

    With an `output_dir`, later calls resume from it and process only new files. Its `mask_counts` table
    holds the running counts, and `mask_changes` holds each micro-batch's additions and retractions. The
    first call's `expected_documents` permanently fixes the number of state keys. Labels are applied as
    of the time a document arrives.

    Filters apply to the full text. A null text is treated as empty, and a null source maps to the part "".
    Rows with the same id are counted separately and are not duplicates of each other, and rows with a
    null id are excluded from duplicate detection. A document is good or toxic if any of its labels marks
    it so. No other columns are read, and empty input produces an empty result.
    """
    spark = docs_stream.sparkSession
    use_small_batches(spark)
    store = Store(spark, output_dir)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_state_keys = max(
        expected_documents // TEXTS_PER_STATE_KEY,
        MIN_STATE_KEYS_PER_PARTITION * num_partitions,
    )
    counts_table = store.table("mask_counts")
    with store.transaction() as metadata:
        audit_config = metadata["notes"].setdefault(
            "audit", {"conditions": filters.conditions, "state_keys": num_state_keys}
        )
        if tuple(audit_config["conditions"]) != filters.conditions:
            raise ValueError(
                f"{output_dir} holds the audit of other filters: {audit_config['conditions']}"
            )
        if not counts_table.exists():
            counts_table.overwrite(
                spark.sql(
                    "SELECT '' part, 0 mask, 0L documents, 0L good, 0L toxic LIMIT 0"
                )
            )

    def merge_deltas(deltas: DataFrame) -> None:
        aggregations = to_columns(
            "sum(n) AS documents",
            "sum(IF(good, n, 0)) AS good",
            "sum(IF(toxic, n, 0)) AS toxic",
        )
        grouped_deltas = deltas.groupBy(
            *to_columns("part", "mask", "n < 0 AS retracted")
        )
        latest_changes = store.write(
            "latest_changes", grouped_deltas.agg(*aggregations)
        )
        store.table("mask_changes").append(latest_changes)
        merged = (
            counts_table.read()
            .unionByName(latest_changes.drop("retracted"))
            .groupBy("part", "mask")
        )
        counts_table.overwrite(
            merged.agg(*to_columns(*sum_exprs("documents", "good", "toxic"))).where(
                "documents > 0"
            )
        )

    doc_masks = _compute_filter_masks(docs_stream, labels, filters)
    process_micro_batches(
        stream_counter_deltas(
            doc_masks, max(filters.bits.values()), audit_config["state_keys"]
        ),
        store,
        merge_deltas,
        AVAILABLE_NOW,
    )
    return build_interaction_report(
        Store(labels.sparkSession, store.folder.path).read("mask_counts"), filters
    )


def build_interaction_report(
    mask_counts: DataFrame, filters: FilterConfig = FilterConfig()
) -> DataFrame:
    """Expand `(part, mask, documents, good, toxic)` counts into one row per `part`, `filter_order` and `step`.

    Each row counts the documents that remain after the step (`kept`), are dropped by it (`removed`),
    fail its filter but were dropped earlier (`redundant`), or fail only its filter (`unique_fails`),
    along with the good and toxic documents it drops (`good_lost`, `toxic_lost`). `shapley` sums the
    filter's removals over all orderings; divide by the number of orderings to get its Shapley value.
    """
    orderings = lit(["".join(order) for order in permutations(filters.bits)])

    def filter_bit_expr(position: str) -> str:
        return f"(1 << ascii(substring(filter_order, {position}, 1)) - ascii('A'))"

    def sum_if_expr(value: str, condition: str) -> str:
        return f"aggregate(cells, 0L, (so_far, cell) -> so_far + IF({condition}, cell.{value}, 0))"

    counts_by_part = mask_counts.groupBy("part").agg(
        *to_columns("collect_list(struct(mask, documents, good, toxic)) AS cells")
    )
    steps = counts_by_part.withColumn("filter_order", explode(orderings)).selectExpr(
        "*", f"explode(sequence(1, {len(filters.bits)})) AS step"
    )
    applied_mask = f"aggregate(sequence(1, step), 0, (so_far, place) -> so_far | {filter_bit_expr('place')}) AS applied"
    fails_filter = "(cell.mask & own) <> 0"
    is_first_failure = "(cell.mask & applied) = own"
    # Among the filters a document fails, each one runs first in an equal share of the orderings.
    shapley_share = (
        f"documents * ({math.factorial(len(filters.bits))} DIV bit_count(cell.mask))"
    )
    return steps.selectExpr(
        "*", f"{filter_bit_expr('step')} AS own", applied_mask
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        f"{sum_if_expr('documents', '(cell.mask & applied) = 0')} AS kept",
        f"{sum_if_expr('documents', is_first_failure)} AS removed",
        f"{sum_if_expr('documents', f'{fails_filter} AND NOT {is_first_failure}')} AS redundant",
        f"{sum_if_expr('documents', 'cell.mask = own')} AS unique_fails",
        f"{sum_if_expr('good', is_first_failure)} AS good_lost",
        f"{sum_if_expr('toxic', is_first_failure)} AS toxic_lost",
        f"{sum_if_expr(shapley_share, fails_filter)} AS shapley",
    )


def _compute_filter_masks(
    docs: DataFrame, labels: DataFrame, filters: FilterConfig
) -> DataFrame:
    """Return each document's digest, stateless filter bitmask and labels, dropping the text column."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(source, '') AS part",
        "coalesce(text, '') AS text",
    )
    doc_metrics = with_struct_fields(
        texts,
        map_texts(
            _compute_text_metrics,
            ", ".join(f"{name} bigint" for name in TEXT_METRICS),
            "text",
        ),
    )
    bit_exprs = [
        f"IF({condition}, {bit}, 0)"
        for condition, bit in zip(filters.conditions, filters.bits.values())
    ]
    mask_expr = " + ".join(bit_exprs) or "0"
    doc_masks = doc_metrics.selectExpr(
        "doc_id", "part", "unhex(sha2(text, 256)) AS digest", f"{mask_expr} AS mask"
    )
    positive_labels = labels.where("quality = 1 OR toxic = 1").groupBy("doc_id")
    label_flags = positive_labels.agg(
        *to_columns("any(quality = 1) AS good", "any(toxic = 1) AS toxic")
    )
    return doc_masks.join(label_flags, "doc_id", "left").fillna(
        False, ["good", "toxic"]
    )


def _compute_text_metrics(texts: list[bytes]) -> pa.Array:
    rows = [
        (
            len(words := text.split()),
            len(set(words)),
            len(text.translate(None, _NON_UPPERCASE_BYTES)),
        )
        for text in texts
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in zip(*rows)], TEXT_METRICS
    )
