"""Synthetic corpus generators and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.sources.tables import create_local_table

CLASHING_COLUMNS = (
    "count",
    "spans",
    "component_id",
    "score",
    "ids",
    "start",
    "digest",
    "rule",
    "host",
    "kept",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "X",
    "a b",
    "A\x0bB",
    "é É   中文 🙂",
    "nul\x00 byte\x00",
    "ab" * 30_000,
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words, some accented, with enough variety to avoid accidental duplicate passages."""
    return " ".join(
        "".join(rng.choices("abdeiklmnorstué", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def random_toxic_text(rng: random.Random, n_words: int) -> str:
    """Generate random text in which every twentieth word is a synthetic insult."""
    insults = ["Grubwit", "snarfle!", "dolthead", "blightling,"]
    return " ".join(
        f"{random_text(rng, 19)} {rng.choice(insults)}" for _ in range(n_words // 20)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random edits, each replacing one word with zero to two new words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with columns the operators create."""
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns that must not affect results."""
    return with_clashing_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(sets: dict, threshold_pct: int) -> list[tuple]:
    """Return ``(key_a, key_b, intersection_size)`` for each pair that meets the Jaccard similarity threshold."""
    overlaps = ((a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a < b)
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]


def min_node_by_component(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
