"""CLI tests for the jobs that write corpus tables."""

import inspect
from collections import Counter

import pytest

from paysieve.llm import cli
from paysieve.llm.jobs import read_corpus_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    replace_random_words,
    random_text,
)
from tests.support import collect_by_key, write_rows

DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, lang string, n_chars bigint",
        *(f"`{n}` string" for n in CONFLICTING_COLUMNS),
    ]
)
EDGE_CASE_ROWS = [(None, "no id"), (-1, None), (-2, "")]
FOOTER = "\nall rights reserved by nobody"


def run(job, **options):
    cli.main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_corpus(spark, data_dir, rows, lang_fn=lambda doc_id: "en"):
    full_rows = [
        (
            doc_id,
            text,
            lang_fn(doc_id),
            text and len(text) or None,
            *["mine"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in rows
    ]
    write_rows(spark, data_dir / "documents.parquet", DOCUMENTS_SCHEMA, full_rows)
    return data_dir


def table(spark, data_dir, name="documents"):
    return read_corpus_table(spark, str(data_dir), name)


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_parameter_has_cli_option(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text, (_, *params) = (
        capsys.readouterr().out,
        inspect.signature(cli.JOBS[name]).parameters,
    )
    assert all(f"--{param.replace('_', '-')}" in help_text for param in params)


def test_jobs_can_be_chained(spark, tmp_path):
    original = random_text(1, 300)
    passage = random_text(2, 20)
    rows = [
        (1, original),
        (2, replace_random_words(original, 1, 2)),
        (3, f"{passage} three"),
        (4, f"{passage} {random_text(4, 40)}"),
    ]
    rows += [
        (doc_id, f"w{doc_id} {random_text(doc_id, 9)}{FOOTER}") for doc_id in (5, 6, 7)
    ]
    run(
        "dedup_documents",
        data_dir=write_corpus(spark, tmp_path, [*rows, rows[0], *EDGE_CASE_ROWS]),
        out_dir=tmp_path / "a",
    )
    run("dedup_passages", data_dir=tmp_path / "a", out_dir=tmp_path / "b", min_words=20)
    run("dedup_lines", data_dir=tmp_path / "b", out_dir=tmp_path / "c")
    run("shard_documents", data_dir=tmp_path / "c", out_dir=tmp_path / "d", n_shards=2)

    trimmed = [(doc_id, text.removesuffix(FOOTER)) for doc_id, text in rows[4:6]]
    expected = [
        rows[0],
        rows[2],
        (4, random_text(4, 40)),
        *trimmed,
        rows[6],
        *EDGE_CASE_ROWS,
    ]
    shards_df = table(spark, tmp_path / "d", "shards")
    assert collect_multiset(shards_df, "doc_id", "text") == Counter(expected)
    assert (
        shards_df.filter("NOT n_chars <=> length(text) OR `a.b` != 'mine'").count() == 0
    )
    assert collect_multiset(shards_df, "shard").keys() == {(0,), (1,)}


def test_line_dedup_counts_previous_batches_and_is_idempotent(spark, tmp_path):
    first_batch_dir = write_corpus(
        spark, tmp_path / "first", [(1, "a" + FOOTER), (2, "b" + FOOTER)]
    )
    second_batch_dir = write_corpus(
        spark, tmp_path / "second", [(3, "c" + FOOTER), (4, "d" + FOOTER)]
    )
    shared_options = {"index_dir": tmp_path / "index", "out_dir": tmp_path / "out"}
    for data_dir in (first_batch_dir, f"{first_batch_dir}/"):
        run("dedup_lines", data_dir=data_dir, **shared_options)
        assert collect_multiset(table(spark, tmp_path / "out"), "n_dropped") == {
            (0,): 2
        }
    run("dedup_lines", data_dir=second_batch_dir, **shared_options)
    assert collect_multiset(
        table(spark, tmp_path / "out"), "doc_id", "text"
    ) == Counter([(3, "c"), (4, "d" + FOOTER)])


def test_saved_toxicity_model_filters_unlabelled_corpus(spark, tmp_path):
    # "grobble" is a synthetic toxic term.
    rows = [
        (doc_id, f"{random_text(doc_id, 20, 300)} {'grobble' * (doc_id % 4 == 0)}")
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    write_rows(spark, tmp_path / "labels.parquet", "doc_id bigint, toxic int", labels)
    model_path = tmp_path / "model.json"
    report_path = tmp_path / "report"
    run(
        "fit_toxicity",
        data_dir=write_corpus(spark, tmp_path, rows),
        model_path=model_path,
        save=report_path,
    )
    assert collect_multiset(
        spark.read.parquet(str(report_path)), "toxic", "predicted"
    ).keys() == {(0, 0), (1, 1)}

    unlabelled_dir = write_corpus(
        spark,
        tmp_path / "later",
        [(1, "you grobble"), (2, "good day"), *EDGE_CASE_ROWS],
    )
    run(
        "filter_toxic",
        data_dir=unlabelled_dir,
        model_path=model_path,
        out_dir=tmp_path / "out",
        toxic_from=0.6,
    )
    assert collect_multiset(
        table(spark, tmp_path / "out"), "doc_id", "text"
    ) == Counter([(2, "good day"), *EDGE_CASE_ROWS])


def test_mix_matches_target_weights(spark, tmp_path):
    other_language = str.maketrans("w0123456789", "zabcdefghij")
    rows = [
        (
            doc_id,
            random_text(doc_id, 20).translate(other_language if doc_id < 200 else {}),
        )
        for doc_id in range(1000)
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, lambda doc_id: "xx" if doc_id < 200 else "en"
    )
    run(
        "mix_documents",
        data_dir=data_dir,
        out_dir=tmp_path / "out",
        weights='{"en": 1, "xx": 1}',
        budget=0.8,
    )
    assert dict(
        collect_multiset(table(spark, tmp_path / "out"), "lang")
    ) == pytest.approx({("en",): 400, ("xx",): 400}, rel=0.1)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "it's é😀 漢字  \n"),
            (1, "again"),
            (2, random_text(1, 50_000)),
            *EDGE_CASE_ROWS,
        ],
    ],
)
def test_encode_decode_round_trip(spark, tmp_path, rows):
    run(
        "encode_documents",
        data_dir=write_corpus(spark, tmp_path, rows),
        out_dir=tmp_path / "encoded",
    )
    run("decode_tokens", data_dir=tmp_path / "encoded", out_dir=tmp_path / "decoded")
    assert collect_multiset(
        table(spark, tmp_path / "decoded"), "doc_id", "text"
    ) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_locates_edits_from_stored_fingerprints(spark, tmp_path):
    versions = {
        "none": [],
        "old": [
            (1, "Same."),
            (2, "One. Two.\nThree."),
            (3, "Gone."),
            (5, None),
            (None, "no id"),
        ],
        "new": [
            (1, "Same."),
            *[(2, "One. Six!\nThree.")] * 2,
            (4, "Fresh."),
            (5, ""),
            (None, "other"),
        ],
    }
    for name, rows in versions.items():
        run(
            "fingerprint_documents",
            data_dir=write_corpus(spark, tmp_path / name, rows),
            out_dir=tmp_path / name,
        )
    run(
        "locate_edits",
        data_dir=tmp_path / "new",
        earlier_dir=tmp_path / "old",
        out_dir=tmp_path,
    )
    assert sorted(table(spark, tmp_path, "edits").collect()) == [
        (2, "edited", 1 - 10 / 32, [(5, 10)], [(5, 10)]),
        (3, "removed", 0.0, [(0, 5)], []),
        (4, "added", 0.0, [], [(0, 6)]),
    ]
    run(
        "locate_edits",
        data_dir=tmp_path / "new",
        earlier_dir=tmp_path / "none",
        out_dir=tmp_path,
    )
    assert collect_multiset(table(spark, tmp_path, "edits"), "change") == {
        ("added",): 4
    }


def test_embedding_dedup_keeps_first_near_duplicate(spark, tmp_path):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, 0.3], 0),
        (3, [1.0, 0.0], 1),
        (4, [0.0, 1.0], 0),
        (5, None, 0),
    ]
    write_rows(
        spark,
        tmp_path / "embeddings.parquet",
        "vec_id bigint, embedding array<double>, label int",
        rows,
    )
    run(
        "dedup_embeddings",
        data_dir=tmp_path,
        out_dir=tmp_path / "out",
        min_cosine=0.95,
        within="label",
    )
    assert sorted(table(spark, tmp_path / "out", "embeddings").collect()) == [
        rows[0],
        *rows[2:],
    ]


def test_writes_chat_examples_only_for_assistant_turns(spark, tmp_path):
    # Synthetic test conversation.
    messages = [
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
        ("user", "Wait"),
    ]
    turns = [(1, turn_index, *message) for turn_index, message in enumerate(messages)]
    write_rows(
        spark,
        tmp_path / "conversations.parquet",
        "conv_id bigint, turn int, role string, text string",
        turns,
    )
    run("format_chats", data_dir=tmp_path, out_dir=tmp_path)
    examples = collect_by_key(table(spark, tmp_path, "chat_examples"), "n_turns")
    assert {
        n: row.text[row.loss_start :][: row.loss_length] for n, row in examples.items()
    } == {2: "Hello", 4: "Ciao"}
