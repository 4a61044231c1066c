"""Tests for filtering documents by ID without shuffling the whole corpus."""

import pytest

from paysieve.llm.frames import filter_by_doc_ids
from tests.support import get_physical_plan


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_filter_is_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr("paysieve.llm.frames.SCREEN_WORDS", words)
    documents_df = spark.range(2000).selectExpr(
        "nullif(id % 1000, 7) AS doc_id", "string(id) AS text"
    )
    doc_ids_df = spark.range(0, 3000, 7).selectExpr("nullif(id % 1400, 14) AS doc_id")
    expected = [
        row
        for row in documents_df.collect()
        if row.doc_id not in (None, 14) and row.doc_id % 7 == 0
    ]
    assert sorted(filter_by_doc_ids(documents_df, doc_ids_df).collect()) == sorted(
        expected
    )


def test_documents_are_prefiltered_before_shuffle(spark):
    documents_df = spark.range(100).selectExpr("id * 3 AS doc_id", "string(id) AS text")
    plan = get_physical_plan(
        filter_by_doc_ids(documents_df, spark.range(10).selectExpr("id * 2 AS doc_id"))
    )
    assert (
        plan.index("ShuffledHashJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
