import re
from fnmatch import fnmatchcase
from itertools import product

import pytest
from pyspark.errors import PySparkException

from linelytics.llm import jobs
from linelytics.llm.corpus import read_table
from linelytics.llm.url_filter import (
    BROADCAST_RULES,
    RULE_SCHEMA,
    index_rules,
    classify_urls,
)
from tests.llm.samples import get_physical_plan, table

PAGE_SCHEMA = "page_id bigint, url string"


def brute_force_match(page_id: int, url: str | None, rules) -> tuple:
    url_parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_parts[1].encode().lower().decode(), url_parts[2])
        if url_parts
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (fnmatchcase(host, domain) or fnmatchcase(host, f"*.{domain}"))
        and fnmatchcase(path, f"{path_prefix}*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("broadcast_rules", [BROADCAST_RULES, 0])
def test_job_matches_brute_force(spark, plant_dir, monkeypatch, broadcast_rules):
    monkeypatch.setattr("linelytics.llm.url_filter.BROADCAST_RULES", broadcast_rules)
    pages = read_table(spark, plant_dir, "pages").select("page_id", "url").collect()
    result = jobs.url_verdicts(spark, plant_dir)

    assert sorted(result.collect()) == sorted(
        brute_force_match(*page, jobs.URL_RULES) for page in pages
    )
    assert not re.search("NestedLoop|Cartesian|html", get_physical_plan(result))


def test_index_lookup_matches_brute_force_on_edge_case_urls_and_wildcards(spark):
    rules = [
        *jobs.URL_RULES,
        ("ads*.example.com", "/", "block"),
        ("*", "/*/track", "block"),
        ("*ample*", "/x", "block"),
        ("net", "/tie", "allow"),
        ("net", "/tie", "block"),
    ]
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.example.org",
        "badexample.org",
        "example.org:80",
        "examplexorg",
        "ads1.example.com",
        "É.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/a",
        "/ES/",
        "/en/12?x=/es/",
        "?u=http://com/de/",
        "/a/b/tracker#c",
        "/tie",
        "/x\n",
        "/de/" + "a/" * 9000,
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)] + [
        None,
        "",
        "example.org/es/",
    ]
    result = classify_urls(
        table(spark, enumerate(urls), PAGE_SCHEMA), table(spark, rules, RULE_SCHEMA)
    )

    assert sorted(result.collect()) == [
        brute_force_match(page_id, url, rules) for page_id, url in enumerate(urls)
    ]


def test_indexes_rule_by_least_frequent_complete_token(spark):
    rules = [
        ("example.org", "/es/", "block"),
        ("example.org", "/rare", "block"),
        ("*ample*", None, "allow"),
    ]
    tokens = table(
        spark, [("org",)] * 5 + [("example",)] * 3 + [("/es",)] * 2, "token string"
    )
    index = {
        row.rule: row.token
        for row in index_rules(table(spark, rules, RULE_SCHEMA), tokens).collect()
    }

    assert index == {
        "example.org/es/": "/es",
        "example.org/rare": "example",
        "*ample*": "",
    }


def test_handles_duplicates_extra_columns_and_empty_inputs(spark):
    pages = table(
        spark,
        [(None, "http://a.b/c", "old", "old")] * 2,
        f"{PAGE_SCHEMA}, host string, token string",
    )
    empty_rules = table(spark, [], RULE_SCHEMA)
    catch_all_rules = table(spark, [(None, None, "block")], RULE_SCHEMA)

    assert classify_urls(pages, empty_rules, default="block").collect() == [
        (None, "a.b", "/c", None, "block")
    ]
    assert classify_urls(pages, catch_all_rules).collect() == [
        (None, "a.b", "/c", "*", "block")
    ]
    assert classify_urls(table(spark, [], PAGE_SCHEMA), catch_all_rules).collect() == []
    with pytest.raises(PySparkException, match="must allow or block"):
        classify_urls(pages, table(spark, [("a.b", "/", "maybe")], RULE_SCHEMA))
