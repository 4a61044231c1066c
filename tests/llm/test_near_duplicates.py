"""Test connected components and document and vector near-deduplication against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import cover_tree
from paysieve.llm.components import connected_components
from paysieve.llm.embedding_dedup import near_duplicate_vectors
from paysieve.llm.minhash import MinMaxHasher, near_duplicates
from paysieve.runtime import create_small_dataframe
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
    reference_components,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, [*edges, (None, 3)], "node bigint, other bigint")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in reference_components(edges).items() if node != root
    }


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def test_near_duplicate_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("paysieve.llm.minhash.BLOCK_DOCUMENTS", 4)
    base_text = random_text(1, 150)
    passage = random_text(2, 60)
    long_text = random_text(3, 60_000)
    threshold_words = random_text(4, 104).split()
    texts = [replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(60)]
    texts += [f"{passage} {random_text(100 + seed, 3 + seed)}" for seed in range(20)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:89]),
        " ".join(threshold_words[16:]),
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
    ]
    texts += ["a " * 9, "a " * 5, "a " * 4]
    rows = list(zip(random.Random(5).sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[0],
        (None, base_text),
        (900, random_text(6, 30)),
        (900, random_text(7, 30)),
        (901, random_text(7, 30)),
        (899, random_text(6, 30)),
    ]

    shingle_sets = [(doc_id, reference_shingles(text)) for doc_id, text in rows]
    roots = reference_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id)
        and left
        and 100 * len(left & right) >= 85 * len(left | right)
    )
    expected = Counter(
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    )
    result_df = near_duplicates(make_documents_df(spark, rows), MinMaxHasher(85))
    assert (
        collect_multiset(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHasher()
    texts = [random_text(seed, 200) for seed in range(100)]
    edited_texts = [replace_random_words(text, 1, 8) for text in texts]
    left, right = (
        hasher.signatures(hasher.shingle_sets(pa.array(batch)))
        for batch in (texts, edited_texts)
    )
    left_shingles = reference_shingles(texts[0])
    right_shingles = reference_shingles(edited_texts[0])
    for matches in np.split(left == right, 2, axis=1):
        assert matches.mean() == pytest.approx(
            len(left_shingles & right_shingles) / len(left_shingles | right_shingles),
            abs=0.02,
        )


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    vectors = np.random.default_rng(1).normal(size=(400, 3))
    ancestors = cover_tree.build(vectors).T
    distances = cover_tree.cosine_to_distance(cosine_similarity_matrix(vectors))
    for level, radius in enumerate(cover_tree.LEVEL_RADII):
        nodes = np.unique(ancestors[level])
        assert set(nodes) <= set(ancestors[level + 1])
        assert (distances[np.ix_(nodes, nodes)] + 9 * np.eye(len(nodes)) > radius).all()
        assert (distances[ancestors[level], ancestors[level + 1]] <= radius).all()


@pytest.mark.parametrize("min_cosine", [-0.5, 0.9, 0.98, 0.9999])
def test_traversal_covers_each_similar_pair_exactly_once(min_cosine):
    vectors = np.random.default_rng(2).normal(size=(300, 3))
    left, right = (
        cover_tree.CoverTree.of(half, cover_tree.build(half))
        for half in np.split(vectors, 2)
    )
    pair_counts = np.zeros((150, 150), int)
    for level, rows, columns in cover_tree.find_linked_nodes(left, right, min_cosine):
        node_adjacency = np.zeros_like(pair_counts)
        node_adjacency[rows, columns] = 1
        pair_counts += node_adjacency[
            np.ix_(left.ancestors[level], right.ancestors[level])
        ]
    assert (
        pair_counts == (cosine_similarity_matrix(vectors)[:150, 150:] >= min_cosine)
    ).all()


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("paysieve.llm.embedding_dedup.CELL_POINTS", 60)
    rng = np.random.default_rng(3)
    cluster = [1, 2, 3] + rng.normal(size=(150, 3)) * 0.03
    vectors = np.vstack(
        [
            rng.normal(size=(250, 3)),
            cluster,
            cluster[:1] * np.arange(1, 30)[:, None],
            cluster[:5],
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 9 == 0, 1, 0)
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_components(
        (ids[left], ids[right]) for left, right in zip(*np.nonzero(adjacency))
    )
    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    expected = [
        (vec_id, n_links, roots.get(vec_id, vec_id))
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, 2.0, np.nan],
        [1.0, 2.0, np.inf],
        [1.0, 2.0],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    expected += [(1000 + i, 0, 1000 + i) for i in range(len(invalid_vectors))]
    rows += [
        (2000, [1.0, 2.0, 3.0], None),
        (2001, [1.0, 2.0, 3.0], None),
        (None, [1.0, 2.0, 3.0], 0),
    ]
    expected += [(2000, 0, 2000), (2001, 0, 2001), (None, 0, None)]
    rows += [
        (3000, [1e300, 1e300], 5),
        (3001, [1e-300, 1e-300], 5),
        (3001, [1e-300, 1e-300], 5),
    ]
    expected += [(3000, 2, 3000), (3001, 2, 3000), (3001, 2, 3000)]

    vectors_df = create_small_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS ball", "0 AS vector", "0 AS n_links"
    )
    result = collect_multiset(
        near_duplicate_vectors(vectors_df), "vec_id", "n_links", "component_id", "kept"
    )
    assert result == Counter(
        (vec_id, n_links, root, vec_id == root) for vec_id, n_links, root in expected
    )


def test_vector_dedup_handles_empty_input(spark):
    assert (
        near_duplicate_vectors(
            create_small_dataframe(spark, [], VECTORS_SCHEMA), within=None
        ).count()
        == 0
    )
