"""Synthetic text generators and verification helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from paysieve.runtime import create_small_dataframe

# Internal and output column names of the operators, plus one that needs quoting. Input columns may collide with these.
CONFLICTING_COLUMNS = [
    "_helper",
    "version",
    "key",
    "start",
    "pivot",
    "row",
    "col",
    "size",
    "Rate",
    "n_words",
    "n_lines",
    "a.b",
]


def random_words(seed: int, n_words: int, vocab_size: int = 10**6) -> list[str]:
    """Generate random words. A small ``vocab_size`` produces repeated n-grams by chance."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_text(seed: int, n_words: int, vocab_size: int = 10**6) -> str:
    return " ".join(random_words(seed, n_words, vocab_size))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark, rows: Iterable[tuple]):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows and add :data:`CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the given columns of a small DataFrame as a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns).collect()))


def reference_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for left, right in edges:
        if components.setdefault(left, {left}) is not components.setdefault(
            right, {right}
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
