"""Command-line interface: ``python -m paysieve <job> ...``, with one option per job parameter."""

from __future__ import annotations

from collections.abc import Sequence

from paysieve.command_line import CommandLine, Job, find_jobs
from paysieve.plans import (
    evaluation,
    experiments,
    explanation,
    exploration,
    features,
    ingestion,
    lookups,
    operations,
    requests,
    sampling,
    scoring,
    serving,
    training,
)
from paysieve.streaming import ingestion as streamed_ingestion
from paysieve.streaming import monitoring, profiles
from paysieve.streaming import scoring as streamed_scoring

_JOB_MODULES = (
    ingestion,
    exploration,
    features,
    lookups,
    sampling,
    training,
    experiments,
    evaluation,
    scoring,
    explanation,
    requests,
    serving,
    operations,
    streamed_ingestion,
    streamed_scoring,
    profiles,
    monitoring,
)

_INPUTS = {
    "data_dir": "folder with one <table>.parquet per table",
    "input_dir": "folder of daily files",
    "history_dir": "folder of labelled transaction files",
    "requests_path": "table of scoring requests",
    "landing_dir": "folder in which new files land",
}
_OPTIONS = {
    **_INPUTS,
    "model_dir": "folder with saved_models and model_nodes",
    "lookup_dir": "folder with customer_lookup and terminal_lookup",
    "serving_dir": "folder in which the deployed models and lookups are published",
    "tuning_dir": "folder in which thresholds and calibrations are published",
    "store_dir": "folder with the stored card_transactions",
    "out_dir": "folder for the tables that the job writes",
    "model_name": "which saved model to use",
    "trusted": "vouch that the pickles are safe to load",
    "further_columns": "more columns to keep, such as 'channel string, fee double'",
    "leak_free": "take statistics from the training period only",
    "files_per_batch": "most files in one batch",
    "follow": "keep waiting for new files",
    "count": "how many rows to keep",
}


def jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function that takes a SparkSession and an input location."""
    return find_jobs(_JOB_MODULES, _INPUTS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    CommandLine(
        "paysieve", "Fraud detection for card payments on Spark.", jobs(), _OPTIONS
    ).run(argv)
