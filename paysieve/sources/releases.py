"""Atomic publishing of related tables, such as a model and its lookups.

Tables are staged in a new draft directory, then committed with a manifest that maps every table published so far to
its draft. Readers use the latest manifest, so an interrupted write leaves either the old release or the new one.
Assumes a single writer. Draft directories are not cleaned up automatically.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from paysieve.files import glob, publish_text, read_text
from paysieve.sources.tables import read_table


@dataclass(frozen=True)
class Release:
    """A snapshot of a directory's tables. Release 0 contains only the tables stored directly in that directory."""

    spark: SparkSession
    folder: str
    number: int = 0
    drafts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def draft_folder(self, draft_id: str | None = None) -> str:
        """Return the directory path for a draft, generating a new draft ID by default."""
        return f"{self.folder}/releases/{draft_id or uuid.uuid4().hex}"

    def home(self, table_name: str) -> str:
        """Return the directory that contains the given table."""
        return (
            self.draft_folder(self.drafts[table_name])
            if table_name in self.drafts
            else self.folder
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a table from this release with its declared schema."""
        return read_table(self.spark, self.home(table_name), table_name)

    def publish(self, draft_dir: str, notes: dict | None = None) -> Release:
        """Commit the tables in ``draft_dir`` as the next release, carrying over all other tables from this one."""
        table_names = (
            posixpath.basename(path).removesuffix(".parquet")
            for path in glob(self.spark, f"{draft_dir}/*")
        )
        manifest = {
            "number": self.number + 1,
            "drafts": self.drafts
            | dict.fromkeys(table_names, posixpath.basename(draft_dir)),
            "notes": self.notes | (notes or {}),
        }
        publish_text(
            self.spark,
            f"{self.folder}/releases/{self.number + 1:010d}.json",
            json.dumps(manifest),
        )
        return Release(self.spark, self.folder, **manifest)


def open_release(
    spark: SparkSession, folder: str, number: int | None = None
) -> Release:
    """Load release ``number`` from ``folder``, defaulting to the latest release."""
    folder = folder.rstrip("/")
    manifests = (
        glob(spark, f"{folder}/releases/*.json")
        if number is None
        else [f"{folder}/releases/{number:010d}.json"]
    )
    return Release(
        spark,
        folder,
        **(json.loads(read_text(spark, manifests[-1])) if manifests else {}),
    )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a draft directory to write to, and publish it if the ``with`` block succeeds."""
    release = open_release(spark, folder)
    draft_dir = release.draft_folder()
    yield draft_dir
    release.publish(draft_dir)
