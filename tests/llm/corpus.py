"""Synthetic documents and pure-Python reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from changestream.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One two three four five six seven",
    "ONE two\tthree\nfour  five six seven ",
    "one",
    "Ünï ÜNÏ   😀 漢字 \x00 ▁ </s> é",
    "12345 -- 67",
    "a" * 300_000,
    " ".join(f"word{i * i % 5_003}" for i in range(90_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``documents`` DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], TABLE_SCHEMAS["documents"]
    ).coalesce(2)


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_words(rng: random.Random, length: int, vocab_size: int = 500) -> list[str]:
    """Generate random words, with frequencies skewed towards the start of the vocabulary."""
    return [f"w{int(vocab_size * rng.random() ** 2)}" for _ in range(length)]


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to ``(smallest id in its connected component, degree)``."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(components, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), degrees[node]) for node, component in components.items()
    }
