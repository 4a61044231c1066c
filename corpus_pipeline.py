"""Turn raw documents into training tokens: toxicity filtering, line and near-duplicate removal, mixing and encoding.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including any
extra ones. Null and empty texts are treated as having no words, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import exists
from paysieve.llm import jobs
from paysieve.llm.arrays import WHITESPACE_CHARS
from paysieve.llm.frames import STEP_SETTINGS
from paysieve.llm.line_dedup import drop_common_lines
from paysieve.llm.minhash import MinMaxHasher, drop_near_duplicates
from paysieve.llm.mixing import MixTargets
from paysieve.runtime import (
    output_folder,
    scratch_scope,
    settings,
    repartition_if_small,
)
from paysieve.sources.tables import table_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on ``docs`` and the ``labels`` table in ``sf_dir``."""
    model = jobs.train_toxicity_from_labels(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    return repartition_if_small(docs).filter(
        model.score("text") < jobs.TOXICITY_THRESHOLD
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them only in the last document.

    Documents left with no words contained only duplicate content and are dropped. Recomputes ``n_chars`` if present.
    """
    deduped_df = drop_common_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_emptied = (F.col("n_dropped") > 0) & (
        F.btrim("text", F.lit(WHITESPACE_CHARS)) == ""
    )
    result_df = (
        deduped_df.filter(~is_emptied)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
    return (
        result_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result_df
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% overlap of five-word shingles), keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, MinMaxHasher(percent=80, shingle_words=5))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the words with smoothed language weights. Rates are capped at 1 to avoid adding duplicates."""
    return jobs.fit_domain_mix(
        docs, MixTargets(budget=0.7, max_rate=1.0), domain="lang"
    ).draw(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and ``round_trips`` (whether the ids decode to the text) per row."""
    encoded_df = repartition_if_small(docs).select(
        "doc_id",
        jobs.load_multilingual_codec(spark).encode_and_verify("text").alias("tokens"),
    )
    return encoded_df.selectExpr(
        "doc_id",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_languages),
    ("bpe_encoding", tokenise),
]


def _read_stage_output(spark: SparkSession, folder: str, stage_name: str) -> DataFrame:
    if not exists(spark, f"{table_path(folder, stage_name)}/_SUCCESS"):
        raise FileNotFoundError(
            f"The stage {stage_name} has left no finished table in {folder}"
        )
    return jobs.read_corpus_table(spark, folder, stage_name)


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_after: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is written to ``out_dir`` and read back.

    ``resume_after`` names a stage that a previous run completed in ``out_dir``; only the stages after it are run.
    """
    stage_names = [name for name, _ in STAGES]
    folder = output_folder(spark, out_dir)
    if resume_after is None:
        docs = jobs.read_corpus_table(spark, sf_dir)
        pending_stages = STAGES
    elif resume_after in stage_names:
        docs = _read_stage_output(spark, folder, resume_after)
        pending_stages = STAGES[stage_names.index(resume_after) + 1 :]
    else:
        raise ValueError(
            f"There is no stage {resume_after}; the stages are {stage_names}"
        )
    for name, stage in pending_stages:
        with scratch_scope(spark), settings(spark, STEP_SETTINGS):
            docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
