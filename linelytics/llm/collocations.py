"""Find collocations: phrases whose words co-occur far more often than their individual frequencies predict."""

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.llm.phrase_counts import PhraseCountConfig, count_frequent_phrases
from linelytics.llm.workspace import Workspace
from linelytics.operators.rows import lookup
from linelytics.session import materialize

SCORE_SCALE = 1_000_000
# Approximate number of partial rankings merged into one in each round.
RANKING_MERGE_FAN_IN = 6


def find_collocations(
    docs: DataFrame,
    counting: PhraseCountConfig = PhraseCountConfig(),
    top_k: int = 2000,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the `top_k` multi-word phrases per `lang`, as `(lang, rank, phrase, a, l, r, n, score)`.

    Texts are read in full, with A-Z lowercased. They are split into segments at punctuation and line
    breaks, then into words at spaces and tabs. See `rank_collocations` for scoring and ordering.

    A null `lang` is treated as `und` and a null text as empty. Duplicate rows are all counted and other
    columns are ignored. An empty table or a language with no frequent phrases produces no rows.
    """
    texts = docs.where("text IS NOT NULL").selectExpr(
        "coalesce(lang, 'und') AS lang", "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        phrases, word_totals = count_frequent_phrases(texts, counting, workspace)
        return materialize(
            rank_collocations(phrases, word_totals, top_k, subsumption_percent)
        )


def rank_collocations(
    phrases: DataFrame, word_totals: DataFrame, top_k: int, subsumption_percent: int
) -> DataFrame:
    """Score and rank the frequent phrases `(lang, phrase, n)`, given per-language word totals `(lang, words)`.

    A phrase that occurs `a` times can be split into parts that occur `l` and `r` times. Its score is the
    minimum of `a * a / (l * r)` over all splits, in integer millionths, with ties going to the first split.
    A phrase is dropped if a longer frequent phrase accounts for at least `subsumption_percent` percent of
    its occurrences. Phrases are ranked by score descending, then `a` descending, then byte order.
    In the output, `n` is the language's total word count.
    """
    candidates = phrases.selectExpr(
        "lang", "phrase", "n AS a", "size(split(phrase, ' ')) AS words"
    ).where("words > 1")
    splits = _drop_subsumed_phrases(candidates, subsumption_percent).selectExpr(
        "*", "explode(sequence(1, words - 1)) AS k"
    )
    for side, word_count_expr in (("l", "k"), ("r", "k - words")):
        part_counts = phrases.selectExpr("lang", "phrase AS part", f"n AS {side}")
        splits = splits.selectExpr(
            "*", f"substring_index(phrase, ' ', {word_count_expr}) AS part"
        )
        splits = splits.join(part_counts, ["lang", "part"]).drop("part")
    score = f"(CAST(a AS decimal(19)) * a * {SCORE_SCALE}) DIV (CAST(l AS decimal(19)) * r) AS score"
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        *to_columns(f"min(struct({score}, k, l, r)) AS cut")
    )

    ranked = _top_k_per_language(
        min_splits.selectExpr("lang", "phrase", "a", "cut.*"), top_k
    )
    return lookup(ranked, word_totals, ["lang"]).selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "words AS n", "score"
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Take the top `k` per hash bucket and tree-merge the results, so no single task sorts an entire language."""
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        window = f"PARTITION BY lang, pmod(xxhash64(phrase), {num_buckets}) ORDER BY score DESC, a DESC, phrase"
        scored = (
            scored.drop("rank")
            .selectExpr("*", f"row_number() OVER ({window}) AS rank")
            .where(f"rank <= {k}")
        )
        if num_buckets == 1:
            return scored
        num_buckets = max(num_buckets // RANKING_MERGE_FAN_IN, 1)


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for at least `percent` percent of occurrences.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    affixes = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) AS phrase"
    subphrases = candidates.where("words > 2").selectExpr("lang", affixes, "a")
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        *to_columns("max(a) AS longer")
    )
    not_subsumed = f"longer IS NULL OR CAST(longer AS decimal(19)) * 100 < CAST(a AS decimal(19)) * {percent}"
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .where(not_subsumed)
        .drop("longer")
    )
