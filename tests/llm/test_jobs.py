"""Tests for job parity with reference SQL, edge-case rows, and the end-to-end pipeline."""

import struct
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from paysieve.llm import jobs, jobs_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows, data_folder, write_rows

DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, lang string, n_chars bigint",
        *(f"`{n}` string" for n in CONFLICTING_COLUMNS),
    ]
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.document_duplicates, jobs_sql.NEAR_DEDUP_SQL),
        (jobs.repeated_passages, jobs_sql.SUBSTRING_DEDUP_SQL),
        (jobs.common_lines, jobs_sql.LINE_DEDUP_SQL),
    ],
    ids=["document_duplicates", "repeated_passages", "common_lines"],
)
def test_job_matches_reference_sql(spark, job, sql):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_rows(job(spark, data_dir).toArrow(), pa.table(connection.sql(sql)))


def write_corpus(spark, data_dir, rows, labels):
    full_rows = [
        (*row, row[1] and len(row[1]) or None, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in rows
    ]
    write_rows(spark, data_dir / "documents.parquet", DOCUMENTS_SCHEMA, full_rows)
    write_rows(spark, data_dir / "labels.parquet", "doc_id bigint, toxic int", labels)
    return str(data_dir)


@pytest.mark.parametrize("count", [0, 7])
def test_reports_return_one_row_per_edge_case_row(spark, tmp_path, count):
    rows = [
        (1, "é ok", "en"),
        (1, "é ok", "en"),
        (2, None, None),
        (3, "", "de"),
        (None, "no id", "en"),
    ]
    rows = [*rows, (4, random_text(1, 100_000), "en"), (-5, " ", "de")][:count]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(4, 1), (4, 1), (3, 0), (None, None)]
    )

    def build_expected(value_fn):
        return Counter(
            (doc_id, value_fn(doc_id, (text or "").encode()))
            for doc_id, text, _ in rows
        )

    decoded = collect_multiset(
        jobs.token_round_trip(spark, data_dir), "doc_id", "decoded_sha256"
    )
    assert decoded == build_expected(lambda _, content: sha256(content).hexdigest())
    assert collect_multiset(
        jobs.shard_listing(spark, data_dir), "doc_id", "text_crc32"
    ) == build_expected(lambda _, content: crc32(content))
    scored = collect_multiset(
        jobs.toxicity_scores(spark, data_dir).filter("score BETWEEN 0 AND 1"),
        "doc_id",
        "held_out",
    )
    assert scored == build_expected(
        lambda doc_id, _: doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0
    )
    assert (
        jobs.mixing_rates(spark, data_dir)
        .filter("rate >= 0 AND target_share <= 1")
        .count()
        == count
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "\nall rights reserved by nobody"
    original = random_text(-1, 300)
    rows = [(doc_id, random_text(doc_id, 30, 500), "en") for doc_id in range(300)]
    other_language = str.maketrans("w0123456789", "zabcdefghij")
    rows += [
        (doc_id, random_text(doc_id, 30, 500).translate(other_language), "xx")
        for doc_id in range(300, 340)
    ]
    # "grobble" is a synthetic toxic term.
    rows += [
        (doc_id, f"{random_text(doc_id, 30, 500)} grobble", "en")
        for doc_id in range(400, 460)
    ]
    rows += [
        (500, random_text(500, 30) + footer, "en"),
        (501, footer, "en"),
        (502, random_text(502, 30) + footer, None),
    ]
    rows += [
        (600, original, "en"),
        (601, replace_random_words(original, 1, 2), "en"),
        (700, random_text(700, 5000), "en"),
    ]
    rows += [
        rows[0],
        (None, random_text(800, 30), "en"),
        (801, None, None),
        (802, "", "en"),
    ]
    labels = [(doc_id, int(doc_id >= 400)) for doc_id, _, _ in rows[:400:2]] + [
        (1, None),
        (None, 1),
    ]
    out_dir = tmp_path / "out"
    token_rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels), str(out_dir)
    ).collect()

    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_corpus_table(spark, str(tmp_path)).dtypes
        for df in stage_dfs
    )
    non_toxic, trimmed, deduplicated, mixed = stage_rows = [
        df.collect() for df in stage_dfs
    ]
    ids = [
        {doc_id for doc_id, _, _ in rows},
        *({row.doc_id for row in stage} for stage in stage_rows),
    ]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        set(range(400, 460)),
        {501},
        {601},
    ]
    assert len(non_toxic) == len(rows) - 60 and len(deduplicated) == len(ids[3])
    assert [row.doc_id for row in trimmed if footer in (row.text or "")] == [502]
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text is not None)
    assert ids[4] < ids[3] and len(ids[4] & set(range(300, 340))) >= 37
    assert all(row[4:] == ("mine",) * len(CONFLICTING_COLUMNS) for row in mixed)
    assert len(token_rows) == len(mixed) and all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in token_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [], []), str(tmp_path / "out")
        ).count()
        == 0
    )


def test_pipeline_resumes_only_after_completed_stage(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(1, "left out", "en"), (2, "drawn", "en")], []
    )
    out_dir = f"{tmp_path}/out"
    jobs.read_corpus_table(spark, data_dir).filter("doc_id = 2").write.parquet(
        f"{out_dir}/mixing.parquet"
    )
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir, out_dir, resume_after="mixing"), "doc_id"
    ) == {(2,): 1}
    (tmp_path / "out" / "near_dedup.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="near_dedup"):
        corpus_pipeline.run(spark, data_dir, out_dir, resume_after="near_dedup")
    with pytest.raises(ValueError, match="no stage"):
        corpus_pipeline.run(spark, data_dir, out_dir, resume_after="sorting")


def test_token_report_hashes_codec_token_ids(spark, tmp_path):
    texts = [None, "", "it's 12 o'clock  \n", "é😀 漢字", random_text(1, 200_000)]
    data_dir = write_corpus(
        spark, tmp_path, [(doc_id, text, "en") for doc_id, text in enumerate(texts)], []
    )
    encoded_df = jobs.read_corpus_table(spark, data_dir).select(
        "doc_id", jobs.load_multilingual_codec(spark).encode("text").ids
    )
    packed_ids = {
        doc_id: struct.pack(f"<{len(ids)}I", *ids)
        for doc_id, ids in encoded_df.collect()
    }
    expected = [
        (doc_id, len(content) // 4, sha256(content).hexdigest())
        for doc_id, content in packed_ids.items()
    ]
    assert collect_multiset(
        jobs.token_round_trip(spark, data_dir), "doc_id", "n_tokens", "ids_sha256"
    ) == Counter(expected)
