"""Two-pass exact deduplication, in which the second pass shuffles only candidate duplicates.

The first pass builds a `RepeatFilter` over the text digests. In the second, rows the filter reports
as unique skip the shuffle, and the rest are grouped by their full SHA-256 digest. A false positive
therefore costs one extra shuffled row but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from linelytics.functions.sql import to_columns
from linelytics.llm.repeat_filter import MAX_WORDS, RepeatFilter
from linelytics.llm.workspace import Workspace
from linelytics.operators.rows import lookup
from linelytics.session import materialize

WHITESPACE = " \t\n\v\f\r"
# Within a duplicate group, the row that sorts first by this key is kept.
_DEDUP_SORT_KEY = "struct(-length(coalesce(text, '')) AS shortness, doc_id IS NULL AS lacks_id, doc_id)"


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITESPACE, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for each row of `docs`, reading the texts once.

    Full texts are compared after removing `ignored_chars`, with null treated as empty. In each group,
    the row with the longest original text is `kept`, with ties broken by smallest `doc_id`, nulls
    last. Identical rows are counted separately, and exactly one row per group is kept. Only `doc_id`
    and `text` are read, and empty input produces an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        rank = struct(
            expr(_DEDUP_SORT_KEY).alias("preference"),
            monotonically_increasing_id().alias("row_no"),
        )
        rows = workspace.store(
            docs.select(_text_digest(ignored_chars).alias("digest"), rank.alias("rank"))
        )
        hashes = xxhash64("digest")
        may_repeat = RepeatFilter(
            rows.select(hashes.alias("hash")), max_filter_words
        ).may_repeat(hashes)

        candidates = workspace.store(rows.where(may_repeat))
        groups = candidates.groupBy("digest").agg(
            *to_columns("min(rank) AS best", "count(*) AS group_size")
        )
        unique_rows = rows.where(~may_repeat).selectExpr(
            "*", "rank AS best", "1L AS group_size"
        )
        result = unique_rows.unionByName(
            lookup(candidates, groups, ["digest"])
        ).selectExpr(
            "rank.preference.doc_id",
            "best.preference.doc_id AS keep_id",
            "group_size",
            "rank.row_no = best.row_no AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return materialize(result)


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITESPACE, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns regardless of their names.

    `docs` is read more than once, so it must be deterministic. Duplicates are reduced map-side before the shuffle.
    """
    hashes = xxhash64(_text_digest(ignored_chars))
    with Workspace(docs.sparkSession) as workspace:
        may_repeat = RepeatFilter(
            workspace.store(docs.select(hashes.alias("hash"))), max_filter_words
        ).may_repeat(hashes)
    best_row = min_by(struct("*"), expr(_DEDUP_SORT_KEY)).alias("best")
    return docs.where(~may_repeat).union(
        docs.where(may_repeat)
        .groupBy(_text_digest(ignored_chars))
        .agg(best_row)
        .select("best.*")
    )


def _text_digest(ignored_chars: str) -> Column:
    text = coalesce("text", lit(""))
    for character in ignored_chars:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))
