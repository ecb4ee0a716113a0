"""From raw documents to token ids: identify languages, drop near duplicates, pseudonymize, mix, tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's output. Every stage handles nulls in any column, texts of any
length, duplicate rows and empty input, and passes extra columns through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from linelytics.llm.corpus import read_table, word_count
from linelytics.llm.jobs import (
    load_default_vocabulary,
    get_surrogate_key,
    assign_weights_round_robin,
)
from linelytics.llm.language import filter_by_language_score, train_language_model
from linelytics.llm.mixing import resample_sources
from linelytics.llm.near_duplicates import drop_near_duplicates
from linelytics.llm.surrogates import replace_personal_data
from linelytics.llm.tokenization import encode_and_decode
from linelytics.llm.workspace import write_and_reread
from linelytics.session import build_session, scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mainly in one of the languages labelled in `docs`, and fill in missing labels.

    Null texts and texts with no letters are dropped. If no row has a label, all other rows are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with the same id are collapsed into one. Null texts, texts with no words and rows without an id are kept.
    """
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute `n_chars`. All rows are kept, and null texts stay null."""
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(spark), report=None
    )
    return pseudonymized_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights 5, 2, 1, assigned round-robin, while preserving the total word count.

    Rows are dropped or duplicated, ids included, and the null source is ordered last. Null texts and
    texts with no words are dropped. Duplicate input rows are counted separately.
    """
    return resample_sources(docs, assign_weights_round_robin(docs), word_count())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and the `decoded` text, overwriting any existing columns with those names.

    All rows are kept. A null text has no tokens and decodes to an empty string.
    """
    return encode_and_decode(docs, load_default_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate),
    ("personal_data", pseudonymize),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under `output_dir` (by default in the
    shared checkpoint directory) and read back for the next stage.
    """
    base_dir = output_dir or scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
