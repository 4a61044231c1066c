"""Tests for Merkle fingerprints: root hash equality and locating edits by comparing trees."""

from hashlib import sha256

import pytest

from paysieve.llm.merkle import compare_trees, merkle_tree
from paysieve.runtime import create_small_dataframe
from tests.llm.corpus import random_text

LONG_TEXT = "\n".join(
    f"{random_text(seed, 9)}. {random_text(-seed, 7)}!" for seed in range(1, 20_000)
)
TEXT_PAIRS = [
    (None, ""),
    ("One.", "One."),
    ("One. Two.\nThree é😀. Four?\n\nFive", "One. Two.\nThree é😀. Changed?\n\nFive"),
    ("Same. Same. Same. ", "Same. Same. "),
    ("First.\nSecond.\n", "Second.\nFirst.\n"),
    ("text", "text "),
    ("\n\n...", None),
    (LONG_TEXT, f"A new opening.\n{LONG_TEXT}"),
]


@pytest.fixture(scope="module")
def compared(spark):
    pairs_df = create_small_dataframe(spark, TEXT_PAIRS, "old string, new string")
    trees_df = pairs_df.select(
        "*", merkle_tree("old").alias("a"), merkle_tree("new").alias("b")
    )
    rows = trees_df.select(
        "old", "new", "a.root", "b.root", compare_trees("a", "b")
    ).collect()
    return {(old, new): rest for old, new, *rest in rows}


def test_root_hashes_match_only_for_equal_texts(compared):
    for (old, new), (old_root, new_root, _) in compared.items():
        assert (old_root == new_root) == ((old or "") == (new or ""))


def test_root_hash_nests_section_paragraph_and_sentence_hashes(compared):
    digest = b"One."
    for level_tag in (b"0", b"1", b"2", b"3"):
        digest = sha256(level_tag + digest).digest()
    assert compared["One.", "One."][0] == digest.hex()


@pytest.mark.parametrize(
    "number, removed, added",
    [
        (0, [], []),
        (1, [], []),
        (2, ["Four?\n\n"], ["Changed?\n\n"]),
        (3, ["Same. "], []),
        (4, [], []),
        (5, ["text"], ["text "]),
        (6, ["\n\n..."], []),
        (7, [], ["A new opening.\n"]),
    ],
)
def test_tree_comparison_locates_edits(compared, number, removed, added):
    (old, new), comparison = (text or "" for text in TEXT_PAIRS[number]), compared[
        TEXT_PAIRS[number]
    ][2]
    assert [old[start:end] for start, end in comparison.removed] == removed
    assert [new[start:end] for start, end in comparison.added] == added
    assert comparison.likeness == pytest.approx(
        1 - len("".join(removed + added)) / max(len(old + new), 1)
    )


def test_null_tree_is_treated_as_empty_text_and_empty_input_returns_no_rows(spark):
    trees_df = create_small_dataframe(spark, [("Some text.",)], "text string").select(
        merkle_tree("text").alias("tree")
    )
    comparison_df = trees_df.selectExpr(
        "tree", "if(false, tree, NULL) AS missing"
    ).select(compare_trees("missing", "tree"))
    assert comparison_df.first()[0] == (0.0, [], [(0, 10)])
    assert (
        create_small_dataframe(spark, [], "text string")
        .select(merkle_tree("text"))
        .collect()
        == []
    )
