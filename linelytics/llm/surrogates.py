"""Pseudonymize personal data with keyed surrogates of the same type, using only Spark SQL.

All mentions of an entity get the same surrogate across documents, regardless of spacing or
casing. Distinct entities get distinct surrogates, and no surrogate collides with a real value
mentioned in the corpus. Texts without personal data are not materialized.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct

from linelytics.functions.sql import is_in
from linelytics.llm import personal_data
from linelytics.llm.corpus import unique_column_name
from linelytics.llm.corpus_names import resolve_name_kinds, with_corpus_names
from linelytics.llm.surrogate_values import (
    interleave,
    hmac_key_pads,
    hmac_sha256,
    match_mention_format,
    surrogate,
)
from linelytics.llm.workspace import Workspace
from linelytics.session import materialize

_REPLACED_TYPE = "array<struct<kind: string, start: bigint, surrogate: string>>"
# Treat a name as a single entity even if its mentions are classified as different name kinds.
_KIND_FAMILY_EXPR = (
    f"IF({is_in('kind', personal_data.NAME_KINDS)}, 'name', kind) AS family"
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes | None = None,
    report: str | None = "replaced",
    people: DataFrame | None = None,
) -> DataFrame:
    """Replace personal data in the full `text` with surrogates and list them in the `report` column.

    The report holds `(kind, start, surrogate)`, where `start` is a 0-based code point offset into the new
    text, and contains no original values. It overwrites any column of the same name; pass None to omit it.

    With the same `key`, an entity keeps its surrogate across corpora unless it causes a collision.
    The default key is a digest of all detected entities, so reruns are deterministic and deriving
    the key requires knowing every original value.

    `people` is a `(given_name, surname)` lookup table of any size, such as a customer table. Its names
    are detected even without context cues in any text. Null, empty and duplicate entries are allowed.

    Null and empty texts and those without personal data pass through unchanged, with an empty report.
    All rows are kept, including duplicates, and no other column is read or changed. Empty input gives empty output.
    """
    names_col = unique_column_name(docs, "names")
    report_col = report or unique_column_name(docs, "report")
    has_pii = expr(
        f"{names_col} IS NOT NULL OR {personal_data.has_personal_data('text')}"
    )
    with Workspace(docs.sparkSession) as workspace:
        docs = with_corpus_names(docs, names_col, workspace, people)
        split_df = workspace.store(_split_at_mentions(docs.where(has_pii), names_col))
        exploded_df = split_df.selectExpr(
            "row_no", "posexplode(mentions) AS (place, mention)"
        )
        mentions_df = exploded_df.select("row_no", "place", "mention.*").selectExpr(
            "*", _KIND_FAMILY_EXPR
        )
        entities_df = workspace.store(
            resolve_name_kinds(mentions_df, "family", "identity").select(
                "kind", "identity"
            )
        )
        surrogates_df = assign_surrogates(
            entities_df, key or _fingerprint_entities(entities_df), workspace
        ).selectExpr("*", _KIND_FAMILY_EXPR)
        matched_df = mentions_df.drop("kind").join(
            surrogates_df, ["family", "identity"]
        )
        rewritten_df = materialize(
            _rebuild_texts(
                split_df,
                matched_df.withColumn("surrogate", expr(match_mention_format())),
            )
        )

    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField(f"`{report_col}`", col("replaced"))
    )
    unchanged_df = (
        docs.where(~has_pii)
        .drop(names_col)
        .withColumn(report_col, array().cast(_REPLACED_TYPE))
    )
    result_df = unchanged_df.union(
        rewritten_df.select(updated_row.alias("row")).select("row.*")
    )
    return result_df if report else result_df.drop(report_col)


def assign_surrogates(
    entities: DataFrame, key: bytes, workspace: Workspace
) -> DataFrame:
    """Return `(kind, identity, surrogate)` for each of `entities`, which must be distinct and materialized.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it equals an
    original value, an assigned surrogate, or the candidate of an entity earlier in `(kind, identity)` order.
    """
    pending_df = entities
    assigned_dfs = []
    pads = hmac_key_pads(entities.sparkSession, key)
    reserved_df = entities.selectExpr("identity AS surrogate").distinct()
    for attempt in count():
        seed = hmac_sha256(f"concat_ws(' ', kind, '{attempt}', identity)")
        seeded_df = pending_df.select("kind", "identity", pads).selectExpr(
            "*", f"{seed} AS seed"
        )
        candidates_df = seeded_df.selectExpr(
            "kind", "identity", f"{surrogate(attempt)} AS surrogate"
        )
        is_first = (
            "row_number() OVER (PARTITION BY surrogate ORDER BY kind, identity) = 1"
        )
        joined_df = candidates_df.join(
            reserved_df.selectExpr("surrogate", "true AS is_taken"), "surrogate", "left"
        )
        flagged_df = workspace.store(
            joined_df.selectExpr(
                "* EXCEPT (is_taken)", f"is_taken IS NULL AND {is_first} AS is_granted"
            )
        )
        assigned_dfs.append(flagged_df.where("is_granted").drop("is_granted"))
        pending_df = flagged_df.where("NOT is_granted")
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)


def _split_at_mentions(docs: DataFrame, names_col: str) -> DataFrame:
    """Assign each row an id and split its text into `mentions` and the `gaps` around them."""
    packed_df = docs.select(
        struct("*").dropFields(names_col).withField("text", lit("")).alias("row"),
        "text",
        names_col,
    )
    with_names_df = packed_df.selectExpr(
        "*",
        f"{personal_data.extract_name_parts('text')} || coalesce({names_col}, array()) AS names",
    )
    return with_names_df.selectExpr(
        "*", f"{personal_data.build_mention_pattern('names')} AS pattern"
    ).selectExpr(
        "monotonically_increasing_id() AS row_no",
        "row",
        "split(text, pattern) AS gaps",
        f"""transform(regexp_extract_all(text, pattern, 0),
            mention -> {personal_data.parse_mention("mention", "names")}) AS mentions""",
    )


def _fingerprint_entities(entities: DataFrame) -> bytes:
    """Compute an order-independent 240-bit fingerprint of all entities."""
    hash_parts = (
        f"bigint(conv(substring(sha2(kind || identity, 256), {start}, 15), 16, 10))"
        for start in (1, 16, 31, 46)
    )
    return repr(
        tuple(entities.selectExpr(*(f"bit_xor({part})" for part in hash_parts)).first())
    ).encode()


def _rebuild_texts(split_df: DataFrame, formatted_df: DataFrame) -> DataFrame:
    """Interleave the gaps with the formatted surrogates and return `(row, text, replaced)`."""
    gap_lengths_df = split_df.selectExpr(
        "row_no", "posexplode(transform(gaps, gap -> length(gap))) AS (place, gap)"
    )
    end_offset = "sum(gap + length(lead) + length(surrogate)) OVER (PARTITION BY row_no ORDER BY place)"
    offsets_df = formatted_df.join(gap_lengths_df, ["row_no", "place"]).selectExpr(
        "*", f"{end_offset} - length(surrogate) AS start"
    )
    replacements_df = offsets_df.groupBy("row_no").agg(
        expr("sort_array(collect_list(struct(start, kind, lead, surrogate))) AS fills")
    )
    return split_df.join(replacements_df, "row_no").selectExpr(
        "row",
        f"{interleave('gaps', 'transform(fills, new -> new.lead || new.surrogate)')} AS text",
        "transform(fills, new -> struct(new.kind, new.start, new.surrogate)) AS replaced",
    )
