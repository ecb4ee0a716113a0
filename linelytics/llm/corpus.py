"""Corpus table schemas and readers, plus helpers shared by the operators."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    row_number,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from linelytics.session import materialize, configure_session, with_settings
from linelytics.sources.files import HadoopFolder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Default streaming state store settings. Values set on the session take precedence.
STATE_STORE_CONFIG = {
    # Keep state on disk so it can grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    # RocksDB would otherwise preallocate 4 MiB per partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table, selecting its declared columns and upcasting them to their declared types."""
    raw_df = configure_session(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{table}.parquet"
    )
    return raw_df.to(StructType.fromDDL(SCHEMAS[table]))


def stream_table(
    spark: SparkSession, folder: str, table: str, max_batches: int
) -> DataFrame:
    """Streaming version of `read_table` that reads the existing files in at most `max_batches` micro-batches."""
    corpus_dir = HadoopFolder(spark, str(folder))
    static_df = configure_session(spark).read.parquet(
        f"{corpus_dir.path}/{table}.parquet"
    )
    session = with_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_CONFIG.items()
        },
    )
    files_per_trigger = max(math.ceil(len(static_df.inputFiles()) / max_batches), 1)
    reader = session.readStream.schema(static_df.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(corpus_dir.stream_path(f"{table}.parquet")).to(
        StructType.fromDDL(SCHEMAS[table])
    )


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def is_held_out() -> Column:
    """Flag a deterministic third of all `doc_id`s as the holdout set, which is excluded from training for evaluation."""
    return expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column, replacing any column of the same name."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, chosen deterministically by content hash. Rows with a null id are dropped."""
    valid_docs = docs.where("doc_id IS NOT NULL")
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(xxhash64(to_json(F.struct("*"))))
    return materialize(
        valid_docs.withColumn(rank_col, row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )
