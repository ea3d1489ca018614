"""Helpers for building small synthetic corpora and computing brute-force reference results."""

import random
import re
import string
from collections.abc import Iterable

import duckdb

DOCS_SCHEMA = "doc_id bigint, text string"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_unique_words(seed, n_words: int) -> list[str]:
    """Generate deterministic random words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopéß"
    return ["".join(rng.choices(letters, k=rng.randint(6, 19))) for _ in range(n_words)]


def replace_words(words: list[str], indices: Iterable[int], prefix="x") -> list[str]:
    target_indices = set(indices)
    return [
        f"{prefix}_{i}" if i in target_indices else word for i, word in enumerate(words)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def tokenize(content: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (content or "").translate(_LOWER_ASCII))


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def query_sorted_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return sorted(connection.sql(sql).fetchall())


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
