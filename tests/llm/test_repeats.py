"""Removing repeated passages and common lines, against brute force."""

import random
from collections import Counter, defaultdict

import pytest

from paysieve.llm.line_dedup import (
    LineIndex,
    LineDedupRule,
    drop_common_lines,
    hash_lines,
)
from paysieve.llm.substring_dedup import remove_repeated_passages
from paysieve.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
    random_words,
)
from tests.support import collect_by_key, get_physical_plan


def test_matching_statistics_are_the_longest_known_runs():
    passages = [random_words(seed, 30, 3) for seed in range(4)]
    text = random_words(9, 200, 4)
    runs = {
        tuple(passage[start:end])
        for passage in passages
        for end in range(31)
        for start in range(end + 1)
    }
    longest = [
        max(n for n in range(end + 1) if tuple(text[end - n : end]) in runs)
        for end in range(1, 201)
    ]
    assert SuffixAutomaton.of(passages).matching_statistics(text).tolist() == longest


def reference_substring_dedup(rows, size):
    worded = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    earliest = {}
    for doc_id, parts in sorted(row for row in worded if row[0] is not None):
        for start in range(len(parts) - size + 1):
            earliest.setdefault(tuple(parts[start : start + size]), doc_id)
    for doc_id, parts in worded:
        starts = range(0 if doc_id is None else len(parts) - size + 1)
        repeats = [
            start
            for start in starts
            if earliest[tuple(parts[start : start + size])] < doc_id
        ]
        gone = {place for start in repeats for place in range(start, start + size)}
        yield doc_id, len(parts), len(gone), tuple(
            word for place, word in enumerate(parts) if place not in gone
        )


def test_passages_go_as_by_listing_all_windows(spark, monkeypatch):
    for name, value in {
        "SHARD_WORDS": 1500,
        "BROADCAST_WORDS": 6000,
        "LANE_WORDS": 1000,
    }.items():
        monkeypatch.setattr(f"paysieve.llm.substring_dedup.{name}", value)
    base = random_text(1, 120)
    long = random_text(2, 30_000)
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(40)] + [
        random_text(seed, 300, 2) for seed in range(20)
    ]
    texts += [
        long,
        replace_random_words(long, 1, 500),
        random_text(3, 12),
        random_text(3, 12),
        random_text(4, 13),
        random_text(4, 13).replace(" ", "\n\t"),
    ]
    texts += [
        None,
        "",
        " ",
        random_text(5, 20),
        random_text(5, 20).upper(),
        f"{random_text(6, 20)} " * 3,
        "é ü " * 20,
        "é ü " * 13,
    ]
    rows = list(zip(random.Random(1).sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[0],
        (None, base),
        (900, random_text(7, 30)),
        (900, random_text(7, 30)),
        (900, base),
    ]

    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    found = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result
    ]
    assert Counter(found) == Counter(reference_substring_dedup(rows, 13))
    assert {(row["a.b"], row["_helper"], row["start"]) for row in result} == {
        ("mine",) * 3
    }


def test_what_stays_keeps_its_layout_and_spans_are_maximal(spark):
    rows = [
        (1, "a b c"),
        (2, "b c d e"),
        (3, "Title\n\na b c d e\nend  of it"),
        (4, None),
    ]
    result = collect_by_key(
        remove_repeated_passages(make_documents_df(spark, rows), min_words=3), "doc_id"
    )
    assert [result[key].text for key in (1, 2, 3, 4)] == [
        "a b c",
        "b c d e",
        "Title\n\nend  of it",
        None,
    ]
    assert [tuple(span) for span in result[3].removed_spans] == [(1, 6)]


def reference_line_dedup(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").encode().split(b"\n"):
            holders[line.strip().lower()] |= {doc_id} - {None}

    def stays(doc_id, line):
        key = line.encode().strip().lower()
        return (
            doc_id is None
            or len(key.decode()) < 20
            or len(holders[key]) < 3
            or doc_id == max(holders[key])
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(doc_id, line)]
        yield doc_id, text and "\n".join(kept), len(lines), len(lines) - len(kept)


def rows_with_common_lines():
    draw = random.Random(2)
    lines = [random_text(seed, 4) for seed in range(120)] + [
        "",
        "short line",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ] * 3
    styles = [str, str.upper, " {}\r".format, " {}".format]
    texts = [
        "\n".join(draw.choice(styles)(line) for line in draw.choices(lines, k=6))
        for _ in range(70)
    ]
    texts += [
        None,
        "",
        "\n",
        "\n".join(lines[:3] * 20_000),
        *["the footer of every page"] * 40,
    ]
    return list(zip(draw.sample(range(-50, 500), len(texts)), texts))


def test_lines_go_as_by_counting_all_holders(spark):
    rows = rows_with_common_lines()
    twice = "a line that only two documents hold"
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1])]
    rows += [(900, twice), (900, twice), (901, twice), (None, twice)]
    result = drop_common_lines(make_documents_df(spark, rows))
    assert collect_multiset(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(reference_line_dedup(rows))
    assert set(
        collect_multiset(result.filter("text != ''"), "`a.b`", "_helper", "key")
    ) == {("mine",) * 3}


def test_an_index_grows_by_batches_compacts_and_ignores_a_repeated_one(spark, tmp_path):
    rows = rows_with_common_lines()
    folder = str(tmp_path / "line index")
    for number in (2, 0, 0, 1):
        LineIndex(spark, folder, fanout=2).add(
            make_documents_df(spark, rows[number::3]), f"crawl {number}"
        )
    index = LineIndex(spark, folder)
    assert [len(level) for level in index.manifest["levels"]] == [1, 1]
    cleaned = index.clean(make_documents_df(spark, rows))
    assert collect_multiset(
        cleaned, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(reference_line_dedup(rows))

    late = make_documents_df(
        spark, [(-99, "the footer of every page\nand a line that nobody else has")]
    )
    news = index.news(hash_lines(late, index.rule))
    assert news.count() == 1
    assert (
        get_physical_plan(news).count("Bucketed: true")
        == get_physical_plan(news).count("SortMergeJoin LeftAnti")
        == 2
    )
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, folder, LineDedupRule(min_chars=5))


@pytest.mark.parametrize("operator", [remove_repeated_passages, drop_common_lines])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
