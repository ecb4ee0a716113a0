"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession

TEXT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ki ko ta ti to ma mi mo na",
    "bb": "sch ung ver ich ein der lich keit zu ü",
    "cc": "ла ли ро ра ви ва ще чу до не",
}


def generate_text(seed: int, words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3).cache()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int, min_percent: int
) -> dict[int, int]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= min_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return find_connected_components(shingles, edges)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
