"""Corpus preparation jobs that write cleaned documents, tokens, fingerprints, shards and chat examples.

Cleaning and mixing jobs use the same table name for input and output, so one job's ``out_dir`` can be the next
job's ``data_dir``. See each operator's docstring for how it handles nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.chat import build_prefix_examples
from paysieve.llm.embedding_dedup import near_duplicate_vectors
from paysieve.llm.frames import STEP_SETTINGS
from paysieve.llm.jobs import (
    TOXICITY_THRESHOLD,
    is_held_out,
    fit_domain_mix,
    train_toxicity_from_labels,
    load_multilingual_codec,
    read_corpus_table,
)
from paysieve.llm.line_dedup import LineIndex, LineDedupRule, drop_common_lines
from paysieve.llm.merkle import changed_documents, merkle_tree
from paysieve.llm.minhash import MinMaxHasher, drop_near_duplicates
from paysieve.llm.mixing import MixTargets
from paysieve.llm.sharding import write_shards
from paysieve.llm.substring_dedup import remove_repeated_passages
from paysieve.llm.toxicity import ToxicityModel
from paysieve.runtime import settings, repartition_if_small
from paysieve.sources.tables import write_table


def _write(df: DataFrame, out_dir: str, table_name: str = "documents") -> DataFrame:
    with settings(df.sparkSession, STEP_SETTINGS):
        return write_table(df, out_dir, table_name)


def _refresh_char_counts(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    has_n_chars = "n_chars" in documents.columns
    return (
        documents.withColumn("n_chars", F.length("text").cast("bigint"))
        if has_n_chars
        else documents
    )


def dedup_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    min_cosine: float = 0.98,
    within: str | None = None,
) -> DataFrame:
    """Write deduplicated ``embeddings``, keeping the smallest id in each near-duplicate cluster."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    duplicate_ids = (
        near_duplicate_vectors(embeddings, min_cosine, within)
        .filter("NOT kept")
        .select("vec_id")
    )
    return _write(
        embeddings.join(duplicate_ids, "vec_id", "left_anti"), out_dir, "embeddings"
    )


def dedup_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    percent: int = MinMaxHasher.percent,
) -> DataFrame:
    """Write ``documents`` deduplicated by Jaccard similarity of five-word shingles, keeping one per cluster."""
    return _write(
        drop_near_duplicates(read_corpus_table(spark, data_dir), MinMaxHasher(percent)),
        out_dir,
    )


def dedup_passages(
    spark: SparkSession, data_dir: str, out_dir: str, min_words: int = 13
) -> DataFrame:
    """Remove passages that appear in an earlier document and write ``documents`` along with the removed spans."""
    return _write(
        _refresh_char_counts(
            remove_repeated_passages(read_corpus_table(spark, data_dir), min_words)
        ),
        out_dir,
    )


def dedup_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    index_dir: str | None = None,
    min_chars: int = LineDedupRule.min_chars,
    min_documents: int = LineDedupRule.min_documents,
) -> DataFrame:
    """Deduplicate long lines shared by many documents and write ``documents``.

    If ``index_dir`` is set, the input is one incremental batch and lines from earlier batches also count. Earlier
    outputs are not rewritten. Batches are identified by ``data_dir``, so a rerun does not double-count lines.
    """
    documents = read_corpus_table(spark, data_dir)
    rule = LineDedupRule(min_chars, min_documents)
    if index_dir is None:
        return _write(_refresh_char_counts(drop_common_lines(documents, rule)), out_dir)
    index = LineIndex(spark, index_dir, rule)
    index.add(documents, batch=data_dir.rstrip("/"))
    return _write(_refresh_char_counts(index.clean(documents)), out_dir)


def fit_toxicity(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Train a toxicity model on ``documents`` and ``labels``, and save it as a new file.

    Returns the confusion matrix for the held-out documents, as counts by label and prediction.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_from_labels(documents, labels)
    model.save(spark, model_path)
    test_labels = (
        labels.select("doc_id", "toxic").dropna().filter(is_held_out()).distinct()
    )
    test_docs = (
        documents.select("doc_id", "text")
        .filter(is_held_out())
        .join(test_labels, "doc_id")
    )
    predicted = (
        (model.score("text") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return test_docs.select("toxic", predicted).groupBy("toxic", "predicted").count()


def filter_toxic(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    out_dir: str,
    toxic_from: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Write the ``documents`` that a saved toxicity model scores below ``toxic_from``. No labels are needed."""
    score = ToxicityModel.load(spark, model_path).score("text")
    return _write(
        repartition_if_small(read_corpus_table(spark, data_dir)).filter(
            score < toxic_from
        ),
        out_dir,
    )


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    domain: str = "lang",
    weights: str | None = None,
    budget: float = MixTargets.budget,
    max_rate: float = MixTargets.max_rate,
    seed: int = 42,
) -> DataFrame:
    """Write ``documents`` resampled so that each domain gets its target share of the word count.

    ``weights`` is a JSON object mapping domains to shares. If omitted, the observed shares are smoothed.
    """
    documents = read_corpus_table(spark, data_dir)
    targets = MixTargets(
        json.loads(weights) if weights else None, budget=budget, max_rate=max_rate
    )
    return _write(
        fit_domain_mix(documents, targets, domain).draw(documents, seed), out_dir
    )


def encode_documents(
    spark: SparkSession, data_dir: str, out_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``tokens``: each document's ``token_ids`` and their starting byte ``offsets``."""
    tokens = (
        load_multilingual_codec(spark, tokenizer_dir).encode("text").alias("tokens")
    )
    encoded = repartition_if_small(read_corpus_table(spark, data_dir)).select(
        "doc_id", tokens
    )
    return _write(
        encoded.selectExpr("doc_id", "tokens.ids AS token_ids", "tokens.offsets"),
        out_dir,
        "tokens",
    )


def decode_tokens(
    spark: SparkSession, data_dir: str, out_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Decode ``tokens`` and write ``documents``. Truncated UTF-8 sequences are replaced with U+FFFD."""
    text = F.make_valid_utf8(
        load_multilingual_codec(spark, tokenizer_dir).decode("token_ids").cast("string")
    )
    return _write(
        read_corpus_table(spark, data_dir, "tokens").select(
            "doc_id", text.alias("text")
        ),
        out_dir,
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Write ``fingerprints``: each document's Merkle ``tree``."""
    trees = repartition_if_small(read_corpus_table(spark, data_dir)).select(
        "doc_id", merkle_tree("text").alias("tree")
    )
    return _write(trees, out_dir, "fingerprints")


def locate_edits(
    spark: SparkSession, data_dir: str, earlier_dir: str, out_dir: str
) -> DataFrame:
    """Diff two ``fingerprints`` snapshots and write the changed documents and spans to ``edits``. No text is read."""
    old, new = (
        read_corpus_table(spark, folder, "fingerprints")
        for folder in (earlier_dir, data_dir)
    )
    return _write(changed_documents(old, new), out_dir, "edits")


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str, n_shards: int = 24
) -> DataFrame:
    """Write ``shards`` balanced by byte size. A rerun into the same directory moves as few records as possible."""
    return write_shards(read_corpus_table(spark, data_dir), out_dir, n_shards)


def format_chats(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``chat_examples``: one for each assistant turn of ``conversations``, with its loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return _write(
        build_prefix_examples(turns, keep_unanswered=False), out_dir, "chat_examples"
    )
