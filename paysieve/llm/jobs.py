"""Jobs that run the corpus operators on a data directory, each reporting one row per document or vector.

Reports contain hashes instead of full texts, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import WHITESPACE_PATTERN
from paysieve.llm.bpe import BytePairCodec
from paysieve.llm.domains import train_domain_classifier
from paysieve.llm.embedding_dedup import near_duplicate_vectors
from paysieve.llm.frames import materialise
from paysieve.llm.line_dedup import drop_common_lines
from paysieve.llm.minhash import MinMaxHasher, near_duplicates
from paysieve.llm.mixing import DomainMix, MixTargets, fit_mix
from paysieve.llm.sharding import write_shards
from paysieve.llm.substring_dedup import remove_repeated_passages
from paysieve.llm.toxicity import ToxicityModel, copy_groups, train_toxicity_model
from paysieve.runtime import output_folder, scratch_scope, repartition_if_small
from paysieve.sources.tables import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_from_labels(
    documents_df: DataFrame, labels_df: DataFrame
) -> ToxicityModel:
    """Train on the positives in ``labels_df (doc_id, toxic)``, excluding the holdout set.

    The class prior is the positive rate outside the holdout set. As in training, each group of duplicates counts
    once towards that rate, using the mean of its labels.
    """
    train_df = labels_df.select("doc_id", "toxic").dropna().filter(~is_held_out())
    with scratch_scope(documents_df.sparkSession):
        groups_df = copy_groups(documents_df)
        toxic_rates_df = (
            train_df.join(groups_df, "doc_id")
            .groupBy("group")
            .agg(F.avg(F.expr("int(toxic = 1)")).alias("share"))
        )
        # Decimal sums are order-independent, so partitioning and row order cannot change the model.
        prior = (
            toxic_rates_df.agg(F.avg(F.col("share").cast("decimal(19, 18)"))).first()[0]
            or 0
        )
        return train_toxicity_model(
            documents_df, train_df.filter("toxic = 1"), float(prior), groups=groups_df
        )


def fit_domain_mix(
    documents_df: DataFrame, targets: MixTargets, domain: str = "lang"
) -> DomainMix:
    """Fit a domain mix using a classifier trained on the rows where the ``domain`` column is not null."""
    labels_df = documents_df.select("doc_id", F.col(domain).alias("domain"))
    return fit_mix(
        documents_df, train_domain_classifier(documents_df, labels_df), targets
    )


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the :data:`MULTILINGUAL_RANKS` codec, by default from the local directory set in ``TOKENIZER_DIR``."""
    ranks_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return BytePairCodec(spark, f"{ranks_dir}/{MULTILINGUAL_RANKS}")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def document_duplicates(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Cluster documents whose Jaccard similarity over five-word shingles meets the ``percent`` threshold."""
    return near_duplicates(read_corpus_table(spark, data_dir), MinMaxHasher(percent))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Remove passages that occur in an earlier document, and hash the remaining words joined by single spaces."""
    cleaned_df = remove_repeated_passages(read_corpus_table(spark, data_dir), min_words)
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return materialise(
        cleaned_df.select(
            "doc_id",
            "n_words",
            "n_removed",
            F.sha2(normalised_text, 256).alias("kept_sha256"),
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; hash the token ids (little-endian 32-bit integers) and the decoded bytes."""
    codec = load_multilingual_codec(spark, tokenizer_dir)
    encoded_df = repartition_if_small(read_corpus_table(spark, data_dir)).select(
        "doc_id", codec.round_trip("text").alias("tokens")
    )
    return materialise(
        encoded_df.selectExpr(
            "doc_id",
            "octet_length(tokens.packed_ids) DIV 4 AS n_tokens",
            "sha2(tokens.packed_ids, 256) AS ids_sha256",
            "sha2(tokens.decoded, 256) AS decoded_sha256",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the holdout labels."""
    documents_df = read_corpus_table(spark, data_dir)
    model = train_toxicity_from_labels(
        documents_df, read_corpus_table(spark, data_dir, "labels")
    )
    scored_df = repartition_if_small(documents_df).select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    targets: MixTargets = MixTargets(),
    domain: str = "lang",
) -> DataFrame:
    """Report each document's sampling rate, number of copies, most likely domain and that domain's target share."""
    documents_df = read_corpus_table(spark, data_dir)
    mix = fit_domain_mix(documents_df, targets, domain)
    top_domain = F.expr(
        "array_max(transform(map_entries(posterior), entry -> struct(entry.value, entry.key)))"
    )

    def get_top_domain_share(token_counts) -> Column:
        shares = F.lit((token_counts / (token_counts.sum() or 1)).tolist()).cast(
            "array<double>"
        )
        return F.map_from_arrays(F.map_keys("posterior"), shares)[top_domain["key"]]

    return mix.plan(documents_df).select(
        "doc_id",
        "n_tokens",
        top_domain["key"].alias("domain"),
        top_domain["value"].alias("membership"),
        get_top_domain_share(mix.wanted).alias("target_share"),
        get_top_domain_share(mix.expected).alias("expected_share"),
        "rate",
        "copies",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents from all but the last, and hash the remaining text."""
    cleaned_df = drop_common_lines(read_corpus_table(spark, data_dir))
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def shard_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 24
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size, and return a manifest of the written records.

    ``slot`` is a record's position in its shard. The sharding strategy (``law``) balances bytes, so ``grown_shard``
    cannot be derived from an id alone and is null: adding a shard requires a new version of the shard map.
    """
    sharded_df = write_shards(
        read_corpus_table(spark, data_dir), output_folder(spark, out_dir), n_shards
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )
