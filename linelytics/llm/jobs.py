"""Corpus job entry points. Each job takes a Spark session and a directory of source tables."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linelytics.functions.sql import literal
from linelytics.llm import url_filter
from linelytics.llm.bpe import Vocabulary
from linelytics.llm.collocations import find_collocations
from linelytics.llm.corpus import is_held_out, read_table, stream_table, word_count
from linelytics.llm.exact_duplicates import find_exact_duplicates
from linelytics.llm.filter_audit import audit_filters
from linelytics.llm.fingerprints import MinHashConfig
from linelytics.llm.language import identify_languages, train_language_model
from linelytics.llm.mixing import mix_sources
from linelytics.llm.near_duplicates import find_near_duplicates
from linelytics.llm.surrogates import replace_personal_data
from linelytics.llm.tokenization import encode_and_decode, load_vocabulary
from linelytics.llm.toxicity import train_toxicity_model, score_toxicity
from linelytics.llm.vector_search import top_k_inner_products
from linelytics.session import materialize

# Spark redacts this value in its logs because the config key contains "secret".
SURROGATE_KEY_SETTING = "spark.linelytics.surrogates.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the session's secret key for generating surrogates, or None if it is not set."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def load_default_vocabulary() -> Vocabulary:
    """Load the byte-level BPE vocabulary from the directory in the `TOKENIZER_DIR` environment variable."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def assign_weights_round_robin(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return `(source, weight)`, assigning `weights` round-robin to the sources sorted by name, nulls last."""
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    return (
        docs.select("source")
        .distinct()
        .selectExpr(
            "source",
            f"array({', '.join(map(literal, weights))})[{weight_index}] AS weight",
        )
    )


def personal_data_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace personal data in each document with surrogates, returning the text and the replacement positions."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark)).selectExpr(
        "*", "size(replaced) AS n_replaced"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights 5, 2, 1 assigned round-robin."""
    docs = read_table(spark, source_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(doc_sizes, assign_weights_round_robin(doc_sizes), col("size"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def nearest_embeddings(
    spark: SparkSession, source_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the exact top `k` inner-product matches for every `query_every`-th vector, quantized in steps of 1/64."""
    # Unlike floor(), this returns a double, so NaN and infinite components are preserved.
    quantize_expr = "transform(transform(embedding, x -> 64 * double(x)), x -> rint(x) - IF(rint(x) > x, 1, 0))"
    vectors = read_table(spark, source_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    matches = top_k_inner_products(
        vectors.where(f"vec_id % {query_every} = 0"), vectors, k
    )
    return matches.withColumn("score", col("score").try_cast("bigint"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, load_default_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained without the labels of the held-out third."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs, read_table(spark, source_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "margin"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's languages using a model trained without the held-out third."""
    docs = read_table(spark, source_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "proportions"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near duplicates (at least 85% Jaccard similarity on three-word shingles) and select one to keep per group."""
    return find_near_duplicates(
        read_table(spark, source_dir, "documents"),
        MinHashConfig(shingle_words=3, min_percent=85),
    )


def url_verdicts(
    spark: SparkSession,
    source_dir: str,
    *,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL, and report the matching rule."""
    return url_filter.classify_urls(
        read_table(spark, source_dir, "pages"),
        spark.createDataFrame(rules, url_filter.RULE_SCHEMA),
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by association score."""
    return find_collocations(read_table(spark, source_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and select one to keep per group."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def filter_interactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    micro_batches: int = 4,
) -> DataFrame:
    """Report what the five default filters remove from each source under each of their 120 orderings.

    Rerunning with the same `output_dir` processes only new files.
    """
    docs_stream = stream_table(spark, source_dir, "documents", micro_batches)
    expected_documents = read_table(spark, source_dir, "documents").count()
    return audit_filters(
        docs_stream,
        read_table(spark, source_dir, "labels"),
        expected_documents,
        output_dir=output_dir,
    )
