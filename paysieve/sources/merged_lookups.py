"""Incrementally merge new transactions into saved lookups, counting each payment exactly once.

Each merged lookup is stored with its per-id totals and a ledger of the payments they include, partitioned by day.
Existing ledger partitions are read or rewritten only when their day is redelivered with different content.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.fingerprints import fingerprint
from paysieve.operators.lookup_totals import (
    totals_to_lookup,
    lookup_to_totals,
    apply_payment_deltas,
)
from paysieve.runtime import run_concurrently
from paysieve.sources.lookup_store import save_lookup
from paysieve.sources.releases import Release
from paysieve.sources.tables import (
    rebalance_by_file_date,
    table_path,
    with_file_date,
    write_table,
)


def get_merge_metadata(release: Release, entity: str) -> dict | None:
    """Return a merged lookup's ``first_release`` and ``days`` (each day's fingerprint and staging directory name).

    Returns None if the release's lookup was not produced by a merge, since a rebuilt lookup has no ledger.
    """
    totals_draft = release.drafts.get(f"{entity}_totals")
    return (
        release.notes[entity]
        if totals_draft and totals_draft == release.drafts[f"{entity}_lookup"]
        else None
    )


def _file_date_in(days: Collection[str]) -> Column:
    return F.col("file_date").isin([date.fromisoformat(day) for day in days])


def _merge_lookup(
    release: Release,
    draft: str,
    entity: str,
    saved: DataFrame,
    transactions: DataFrame,
    whole_days: set[str],
) -> dict | None:
    """Write one merged lookup to ``draft`` and return its merge metadata, or None if nothing changed."""
    spark = release.spark
    key = f"{entity}_id"
    metadata = get_merge_metadata(release, entity)
    existing_days = metadata["days"] if metadata else {}
    payments = transactions.select("tx_id", key, "tx_amount", "tx_fraud", "file_date")
    fingerprints = dict(
        payments.groupBy(F.expr("string(file_date)"))
        .agg(fingerprint(payments))
        .collect()
    )
    changed_days = {
        day
        for day in whole_days | fingerprints.keys()
        if fingerprints.get(day) != existing_days.get(day, [None])[0]
    }
    if metadata and not changed_days:
        return None

    incoming_df = (
        payments
        if changed_days >= fingerprints.keys()
        else payments.filter(_file_date_in(changed_days))
    )
    existing_df = incoming_df.limit(0)
    upsert_days = set()
    if days_to_rewrite := changed_days & existing_days.keys():
        ledger_paths = {
            day: table_path(
                release.draft_folder(existing_days[day][1]), f"{entity}_ledger"
            )
            for day in days_to_rewrite
        }
        partition_paths = [
            f"{ledger_path}/file_date={day}"
            for day, ledger_path in ledger_paths.items()
        ]
        existing_df = with_file_date(
            spark.read.schema(payments.schema).parquet(*partition_paths)
        )
        overlap_df = (
            existing_df.join(incoming_df, ["file_date", "tx_id"], "left_semi")
            .select("file_date")
            .distinct()
        )
        upsert_days = {str(day) for (day,) in overlap_df.collect()} - whole_days
    retained_df = existing_df.filter(_file_date_in(upsert_days)).join(
        incoming_df, ["file_date", "tx_id"], "left_anti"
    )
    merged_df = incoming_df.unionByName(retained_df)

    totals_table = f"{entity}_totals"
    totals = (
        spark.read.parquet(table_path(release.home(totals_table), totals_table))
        if metadata
        else lookup_to_totals(saved, key)
    )
    deltas = merged_df.withColumn("sign", F.lit(1)).unionByName(
        existing_df.withColumn("sign", F.lit(-1))
    )
    totals, _ = run_concurrently(
        spark,
        lambda: write_table(
            apply_payment_deltas(totals, deltas, key), draft, totals_table
        ),
        lambda: rebalance_by_file_date(merged_df).write.parquet(
            table_path(draft, f"{entity}_ledger"), partitionBy="file_date"
        ),
    )
    save_lookup(totals_to_lookup(totals, saved.columns), draft, entity)

    # Clear the fingerprints of upserted days: they combine several batches, so no single batch's fingerprint applies.
    fingerprints |= dict.fromkeys(upsert_days, "")
    written_days = {
        day: [digest, posixpath.basename(draft)]
        for day, digest in fingerprints.items()
        if day in changed_days
    }
    days = {
        day: entry for day, entry in existing_days.items() if day not in changed_days
    } | written_days
    return {
        "first_release": metadata["first_release"] if metadata else release.number + 1,
        "days": days,
    }


def merge_into_lookups(
    release: Release,
    saved: Mapping[str, DataFrame],
    transactions: DataFrame,
    redelivered_days: Collection[date] = (),
) -> Release:
    """Merge transactions into a release's lookups, using ``saved`` as the initial state, and publish them together.

    Payments are upserted by day and id, so a day may be resent partially or with extra rows. If none of a day's
    incoming ids match its existing ids, the day is overwritten. ``redelivered_days`` are always overwritten, even if
    they now have no rows. Nothing is published if nothing changes.
    """
    draft = release.draft_folder()
    whole_days = set(map(str, redelivered_days))
    actions = (
        partial(_merge_lookup, release, draft, *lookup, transactions, whole_days)
        for lookup in saved.items()
    )
    metadata_by_entity = {
        entity: metadata
        for entity, metadata in zip(saved, run_concurrently(release.spark, *actions))
        if metadata
    }
    return release.publish(draft, metadata_by_entity) if metadata_by_entity else release
