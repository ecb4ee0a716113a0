import random
import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from linelytics.llm import jobs
from linelytics.llm.corpus import read_table, stream_table
from linelytics.llm.cross_checks import FILTER_INTERACTIONS_SQL
from linelytics.llm.filter_audit import FilterConfig, audit_filters
from linelytics.llm.first_copies import DeduplicationState, stream_counter_deltas
from linelytics.sources.store import Store
from linelytics.streaming.increments import AVAILABLE_NOW, process_micro_batches
from tests.llm.samples import generate_text
from tests.support.duck import connect
from tests.support.tables import assert_same_rows, rows_of, collect_sorted_values

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "mask": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}
TEXTS = [
    None,
    "",
    " \t",
    "short #",
    generate_text(1, 49),
    generate_text(2, 100_000),
    "la " * 60,
    "É" * 19 + "A",
    "É" * 18 + "A",
]
TEXTS += [
    " ".join(f"{prefix}{i}" for i in range(50)) for prefix in ("w", "W", "|", "x\xa0")
]


def write_parquet_file(source_dir: Path, table_name: str, rows: list[tuple]) -> str:
    table_dir = source_dir / f"{table_name}.parquet"
    columns = TABLE_SCHEMAS[table_name]
    table_dir.mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(source_dir)


def reference_audit(docs: list[tuple], labels: list[tuple]) -> list[dict]:
    """Compute the audit by brute force, applying every permutation of the filters to each source's documents."""

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        duplicate_ids = [
            other_id
            for other_id, other_text, _ in docs
            if other_id is not None and (other_text or "") == text
        ]
        filter_results = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and min(duplicate_ids) < doc_id,
        }
        return {filter_id for filter_id, fails in filter_results.items() if fails}

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    rows, shapley = [], Counter()
    for part in {source or "" for _, _, source in docs}:
        source_docs = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, source in docs
            if (source or "") == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining_docs = source_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining_docs if filter_id in failed
                ]
                remaining_docs = [
                    doc for doc in remaining_docs if filter_id not in doc[1]
                ]
                shapley[part, filter_id] += len(removed_ids)
                counts = {
                    "kept": len(remaining_docs),
                    "removed": len(removed_ids),
                    "redundant": sum(filter_id in failed for _, failed in source_docs)
                    - len(removed_ids),
                    "unique_fails": sum(
                        failed == {filter_id} for _, failed in source_docs
                    ),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed_ids),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed_ids),
                }
                rows.append(
                    {"part": part, "filter_order": order, "step": step} | counts
                )
    return [
        row | {"shapley": shapley[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in rows
    ]


def test_late_arriving_lower_ids_retract_masks_across_restarts(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "audit")
    base_id = 2**60
    labels = [
        (
            base_id + rng.randrange(900),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, None]),
        )
        for _ in range(900)
    ]
    labels.append((None, 1, 1))
    source_dir = write_parquet_file(tmp_path, "labels", labels)
    docs = []

    for id_offsets in ([600, 300], [0]):
        for offset in id_offsets:
            ids = [
                None,
                base_id + 300,
                *range(base_id + offset, base_id + offset + 300),
            ]
            texts = [
                rng.choice([rng.choice(TEXTS), "hot", f"rare {rng.randrange(400)}"])
                for _ in ids
            ]
            rows = [
                (doc_id, text, rng.choice(["web", "books", "", None]))
                for doc_id, text in zip(ids, texts)
            ]
            docs += rows + rows[:5]
            write_parquet_file(tmp_path, "documents", rows + rows[:5])
        assert_same_rows(
            jobs.filter_interactions(spark, source_dir, output_dir),
            reference_audit(docs, labels),
        )

    store = Store(spark, output_dir)
    assert store.contents()["notes"]["increment"] == 2
    assert {
        mask < 16
        for (mask,) in collect_sorted_values(
            store.read("mask_changes").where("retracted"), "mask"
        )
    } == {True}


def test_custom_filters_get_own_ids_and_require_separate_output_dir(spark, tmp_path):
    write_parquet_file(tmp_path, "labels", [])
    source_dir = write_parquet_file(
        tmp_path, "documents", [(1, "x", "s"), (2, "x", "s"), (3, "y z", "s")]
    )
    output_dir = tmp_path / "out"
    doc_stream = stream_table(spark, source_dir, "documents", 1)
    labels = read_table(spark, source_dir, "labels")

    report = audit_filters(
        doc_stream, labels, 3, FilterConfig(("words < 2",)), str(output_dir)
    )

    expected_rows = [("AB", 1, 2, 3), ("AB", 2, 0, 1), ("BA", 1, 1, 1), ("BA", 2, 1, 3)]
    assert (
        collect_sorted_values(report, "filter_order", "step", "removed", "shapley")
        == expected_rows
    )
    with pytest.raises(ValueError, match="other filters"):
        audit_filters(doc_stream, labels, 3, output_dir=str(output_dir))


def test_empty_input_returns_empty_report(spark, tmp_path):
    write_parquet_file(tmp_path, "labels", [])

    assert jobs.filter_interactions(
        spark, write_parquet_file(tmp_path, "documents", [])
    ).isEmpty()


def test_small_state_store_partitions_have_low_disk_usage(spark, tmp_path):
    source_dir = write_parquet_file(
        tmp_path,
        "documents",
        [(doc_id, f"text {doc_id}", "s") for doc_id in range(200)],
    )
    doc_stream = stream_table(spark, source_dir, "documents", 1).selectExpr(
        "binary(text) AS digest",
        "doc_id",
        "source AS part",
        "0 AS mask",
        "false AS good",
        "false AS toxic",
    )
    local_dir = Path(spark.sparkContext._temp_dir).parent
    partition_sizes = []
    existing_dirs = set(local_dir.glob("StateStoreId*"))

    def record_disk_usage(changes: DataFrame) -> None:
        changes.collect()
        for partition_dir in set(local_dir.glob("StateStoreId*")) - existing_dirs:
            partition_sizes.append(
                sum(512 * file.stat().st_blocks for file in partition_dir.rglob("*"))
            )

    process_micro_batches(
        stream_counter_deltas(doc_stream, 16, 64),
        Store(spark, str(tmp_path / "out")),
        record_disk_usage,
        AVAILABLE_NOW,
    )

    assert partition_sizes and max(partition_sizes) < 1 << 20


claim_strategy = st.tuples(
    st.sampled_from([b"x", b"y"]), st.integers(0, 4), st.sampled_from("pq")
)


@given(st.lists(st.lists(claim_strategy, max_size=5), max_size=5))
def test_summed_deltas_are_independent_of_arrival_order(batches):
    saved_state, counts = [], Counter()
    for batch in batches:
        state = DeduplicationState(16, saved_state)
        state.add((*record, 0, False, False, 1) for record in batch)
        saved_state = state.held()
        counts.update(state.changes)

    records = sum(batches, [])
    min_id_by_digest = {
        digest: doc_id for digest, doc_id, _ in sorted(records, reverse=True)
    }
    assert counts == Counter(
        (part, 16 * (doc_id > min_id_by_digest[digest]), False, False)
        for digest, doc_id, part in records
    )


def test_job_matches_reference_sql(spark, plant_dir):
    with connect(plant_dir) as connection:
        expected_rows = rows_of(
            connection.sql(FILTER_INTERACTIONS_SQL).to_arrow_table()
        )

    assert_same_rows(jobs.filter_interactions(spark, plant_dir), expected_rows)
