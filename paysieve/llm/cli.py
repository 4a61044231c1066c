"""CLI for corpus preparation jobs: ``python -m paysieve.llm <job> ...``."""

from __future__ import annotations

from collections.abc import Sequence

from paysieve.command_line import CommandLine, find_jobs
from paysieve.llm import preparation

JOBS = find_jobs([preparation], ["data_dir"])

OPTIONS = {
    "data_dir": "folder with one <table>.parquet per table",
    "out_dir": "folder for the table that the job writes",
    "earlier_dir": "folder with the fingerprints of an earlier version of the corpus",
    "index_dir": "folder of the line index that all batches of a corpus share",
    "model_path": "JSON file of the toxicity model",
    "tokenizer_dir": "folder with the rank file; by default the one that TOKENIZER_DIR names",
    "min_cosine": "cosine from which two vectors are near duplicates",
    "within": "compare only vectors that are equal in this column",
    "percent": "share of their shingles from which two documents are near duplicates",
    "min_words": "length from which a repeated passage is removed",
    "min_chars": "length from which a shared line is removed",
    "min_documents": "number of documents from which a line counts as shared",
    "toxic_from": "score from which a document is dropped",
    "domain": "column whose filled rows teach the domains",
    "weights": 'target shares, such as \'{"en": 0.6, "de": 0.4}\'',
    "budget": "words of the mix, as a multiple of the corpus's",
    "max_rate": "most copies of one document",
    "seed": "another seed draws another epoch",
    "n_shards": "number of shards",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    CommandLine(
        "paysieve.llm", "Preparing text corpora for training on Spark.", JOBS, OPTIONS
    ).run(argv)
