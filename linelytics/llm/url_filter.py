"""Allow or block pages by URL pattern, using an inverted index to avoid a cross join of rules and URLs.

Each rule is indexed by one token that every matching URL must contain, choosing the least frequent one among
the URLs. URLs are joined to the index on their tokens, and only those candidate rules have their regexes evaluated.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linelytics.functions.sql import to_columns, literal, is_in
from linelytics.llm.workspace import broadcast_if_small
from linelytics.session import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
BROADCAST_RULES = 200_000

_TOKEN = "[A-Za-z0-9]+"
# A rule token is whole only if it is not adjacent to a wildcard or at the end of the path, which is a prefix match.
_WHOLE_HOST_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_WHOLE_PATH_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL as the fallback join key for rules without a whole token.
_MATCH_ALL_TOKEN = "''"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` and `verdict`.

    `rules` has columns `(host, path, verdict)`. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path; `*` is a wildcard in both. A null host or path in a rule matches
    any host or path. The longest matching rule takes precedence, and ties go to a block rule. If
    no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path runs
    from there to `?` or `#`. Both are empty for a null URL or one without `://`. Rows are deduplicated
    on id, host and path. Other columns are not read, and empty input gives empty output.
    """
    urls_df = pages.selectExpr(
        "page_id",
        _lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")
        + " AS host",
        "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path",
    )
    tokens_df = urls_df.selectExpr(
        "*",
        f"explode(array_append({_tokens(_TOKEN, _TOKEN)}, {_MATCH_ALL_TOKEN})) AS token",
    )
    index_df = broadcast_if_small(
        index_rules(rules, tokens_df.select("token")), BROADCAST_RULES
    )
    candidates_df = tokens_df.join(index_df, "token", "left").where(
        f"rule IS NOT NULL OR token = {_MATCH_ALL_TOKEN}"
    )
    best_match = "max(IF(regexp_like(host || path, pattern), struct(length(rule), verdict, rule), NULL)) AS best"
    classified_df = candidates_df.groupBy("page_id", "host", "path").agg(
        expr(best_match)
    )
    return classified_df.selectExpr(
        "* EXCEPT (best)",
        "best.rule",
        f"coalesce(best.verdict, {literal(default)}) AS verdict",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return `(token, rule, pattern, verdict)`, indexing each rule by its least frequent token in `url_tokens`."""
    validated_verdict = f"IF({is_in('verdict', (ALLOW, BLOCK))}, verdict, raise_error('A URL rule must allow or block'))"
    normalized_df = rules.selectExpr(
        _lower_ascii("coalesce(host, '*')") + " AS host",
        "coalesce(path, '') AS path",
        f"{validated_verdict} AS verdict",
    )
    subdomains = literal(r"(?s)^(?:[^/]*\.)?")
    end_of_host = literal(r"(?=/|\z)")
    pattern = f"concat({subdomains}, {_wildcard_to_regex('host', '[^/]*')}, {end_of_host}, {_wildcard_to_regex('path', '.*')})"
    rule_tokens_df = materialize(
        normalized_df.selectExpr(
            "host || path AS rule",
            f"{pattern} AS pattern",
            "verdict",
            f"explode_outer({_tokens(_WHOLE_HOST_TOKEN, _WHOLE_PATH_TOKEN)}) AS token",
        )
    )
    candidate_tokens_df = broadcast_if_small(
        rule_tokens_df.select("token"), BROADCAST_RULES
    )
    token_counts_df = (
        url_tokens.join(candidate_tokens_df, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = f"coalesce(min_by(token, struct(coalesce(count, 0), token)), {_MATCH_ALL_TOKEN}) AS token"
    return materialize(
        rule_tokens_df.join(token_counts_df, "token", "left")
        .groupBy("rule", "pattern", "verdict")
        .agg(*to_columns(rarest_token))
    )


def _lower_ascii(value: str) -> str:
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _tokens(host_pattern: str, path_pattern: str) -> str:
    """Build SQL for the distinct tokens of `host` and `path`, prefixing path tokens with a slash."""
    path_tokens = f"transform(regexp_extract_all(path, {literal(path_pattern)}, 0), token -> '/' || token)"
    return f"array_union(regexp_extract_all(host, {literal(host_pattern)}, 0), {path_tokens})"


def _wildcard_to_regex(column: str, wildcard_regex: str) -> str:
    punctuation = literal(r"[\p{Punct}&&[^*]]")
    escaped = literal(r"\\$0")
    return f"replace(regexp_replace({column}, {punctuation}, {escaped}), '*', {literal(wildcard_regex)})"
