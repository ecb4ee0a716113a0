"""Propagate person names detected in some documents to the rest of the corpus, using only Spark SQL.

Seed names come from name parts detected in context, common surnames that follow a capitalised
word, and the caller's name registry. A capitalised word after a seed given name is treated as a
surname, and one before a seed surname as a given name. A word that appears in lower case in more
documents than it appears capitalised is treated as an ordinary word and is not propagated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit, struct

from linelytics.functions.sql import to_columns, literal
from linelytics.llm import personal_data
from linelytics.llm.corpus import unique_column_name
from linelytics.llm.personal_data import (
    GIVEN_NAME,
    LIKELY_SURNAME,
    NAME_SEPARATOR,
    NAME_PAIR_PATTERN,
    NAME_PARTICLES,
    SURNAME,
)
from linelytics.llm.workspace import BROADCAST_ROWS, Workspace, broadcast_if_small
from linelytics.operators.rows import lookup
from linelytics.session import materialize

# Word boundaries that exclude fragments of email addresses, URLs and identifiers.
_WORD_START = r"(?<![\p{LC}\d_@/])(?<!\p{Ll}\.)"
_WORD_END = r"(?![\p{LC}\d_@]|\.\p{Ll})"
_WORD_PATTERN = (
    _WORD_START + r"(?:\p{Lu}['’])?\p{LC}++(?:-\p{Lu}\p{LC}++)?+" + _WORD_END
)
_NAMES_TYPE = "array<struct<spelling: string, identity: string, kind: string>>"
_TEXT_DIGEST = "unhex(md5(text))"


def with_corpus_names(
    docs: DataFrame, column: str, workspace: Workspace, people: DataFrame | None = None
) -> DataFrame:
    """Add `column` to `docs`, listing the corpus-wide names that occur in each text, or null if there are none.

    The column has the same type as `extract_name_parts`. The result remains valid after the workspace
    is closed. Texts are shuffled only if the matched names are too numerous to broadcast.
    """
    seeds = workspace.store(_seeds(docs, people, workspace))
    if seeds.isEmpty():
        return docs.withColumn(column, lit(None).cast(_NAMES_TYPE))
    names = resolve_name_kinds(
        seeds.union(_find_adjacent_names(docs, seeds)), "identity"
    )

    distinct_words = f"array_distinct(regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0)) AS words"
    words = docs.selectExpr(f"{_TEXT_DIGEST} AS digest", distinct_words).selectExpr(
        "digest", "explode(words) spelling"
    )
    normalized_words = words.selectExpr("*", "lower(spelling) AS identity")
    occurrences = workspace.store(
        normalized_words.join(broadcast_if_small(workspace.store(names)), "identity")
    )
    capitalised = occurrences.where("spelling <> identity").distinct()
    mentions = workspace.store(
        lookup(capitalised, _filter_mostly_capitalised(occurrences), ["identity"])
    )

    join_key = unique_column_name(docs, "digest")
    names_agg = collect_list(struct("spelling", "identity", "kind")).alias(column)
    names_by_text = materialize(
        mentions.groupBy(col("digest").alias(join_key)).agg(names_agg)
    )
    if mentions.count() <= BROADCAST_ROWS:
        names_by_text = broadcast(names_by_text)
    return docs.join(names_by_text, expr(f"{_TEXT_DIGEST} = {join_key}"), "left").drop(
        join_key
    )


def resolve_name_kinds(mentions: DataFrame, *keys: str) -> DataFrame:
    """Return the most frequent `kind` per key, using the ungendered `GIVEN_NAME` only if no other kind occurs."""
    kind_counts = mentions.groupBy(*keys, "kind").count()
    return kind_counts.groupBy(*keys).agg(
        *to_columns(f"max(struct(kind <> '{GIVEN_NAME}', count, kind)).kind AS kind")
    )


def _seeds(
    docs: DataFrame, people: DataFrame | None, workspace: Workspace
) -> DataFrame:
    """Return the distinct `(identity, kind)` of the seed names to propagate."""
    parts_expr = f"inline({personal_data.extract_name_parts('text')} || {personal_data.extract_likely_surnames('text')})"
    candidates = workspace.store(
        docs.where(personal_data.may_contain_name("text"))
        .selectExpr(parts_expr)
        .drop("spelling")
        .distinct()
    )
    seeds = candidates.where(f"kind <> '{LIKELY_SURNAME}'")
    # Safe to collect: the result is a subset of `COMMON_SURNAMES`.
    if likely_surnames := [
        row.identity for row in candidates.where(f"kind = '{LIKELY_SURNAME}'").collect()
    ]:
        seeds = seeds.union(_confirm_surnames(docs, likely_surnames))
    return (
        seeds if people is None else seeds.union(_extract_registry_names(people))
    ).distinct()


def _confirm_surnames(docs: DataFrame, surnames: list[str]) -> DataFrame:
    """Filter a short list of candidate surnames to those that are not ordinary words in this corpus.

    Using an ordinary word as a seed would misclassify adjacent words as names.
    """
    words = sorted([*surnames, *map(str.capitalize, surnames)])
    initials = "".join(sorted({word[0] for word in words}))
    pattern = literal(f"(?=[{initials}]){_WORD_START}(?:{'|'.join(words)}){_WORD_END}")
    occurrences = docs.selectExpr(
        f"explode(array_distinct(regexp_extract_all(text, {pattern}, 0))) AS spelling"
    )
    confirmed = _filter_mostly_capitalised(
        occurrences.selectExpr("*", "lower(spelling) AS identity")
    )
    return confirmed.selectExpr("identity", f"'{SURNAME}' AS kind")


def _filter_mostly_capitalised(occurrences: DataFrame) -> DataFrame:
    net_counts = occurrences.groupBy("identity").agg(
        *to_columns("sum(IF(spelling = identity, -1, 1)) AS capitalised")
    )
    return net_counts.where("capitalised >= 0")


def _extract_registry_names(people: DataFrame) -> DataFrame:
    """Return `(identity, kind)` for each name part in the registry, excluding initials and particles."""
    names = people.selectExpr(
        f"stack(2, given_name, '{GIVEN_NAME}', surname, '{SURNAME}') AS (name, kind)"
    )
    parts = names.selectExpr(
        f"explode(regexp_extract_all(name, {literal(_WORD_PATTERN)}, 0)) AS part",
        "kind",
    )
    return parts.selectExpr("lower(part) AS identity", "kind").where(
        f"identity NOT RLIKE '^(?:.|{NAME_PARTICLES})$'"
    )


def _find_adjacent_names(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(identity, kind)` for the words that form a full name with a seed anywhere in the corpus."""
    pairs = docs.selectExpr(
        f"explode(regexp_extract_all(text, {literal(NAME_PAIR_PATTERN)}, 1)) AS pair"
    ).distinct()
    stack_expr = f"""stack(2, lower(parts[0]), lower(parts[1]), '{SURNAME}',
                             lower(parts[1]), lower(parts[0]), '{GIVEN_NAME}') AS (seed, identity, kind)"""
    candidates = pairs.selectExpr(
        f"split(pair, {literal(NAME_SEPARATOR)}) AS parts"
    ).selectExpr(stack_expr)
    seed_keys = seeds.selectExpr(
        "identity AS seed",
        f"IF(kind = '{SURNAME}', '{GIVEN_NAME}', '{SURNAME}') AS kind",
    )
    return candidates.join(
        broadcast_if_small(seed_keys), ["seed", "kind"], "left_semi"
    ).select("identity", "kind")
