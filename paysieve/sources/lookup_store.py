"""Save and load the customer and terminal lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve import schemas
from paysieve.files import exists
from paysieve.operators.lookups import Lookups, deduplicate_lookup
from paysieve.runtime import run_concurrently, pin
from paysieve.sources.releases import Release, open_release
from paysieve.sources.snapshots import SnapshotTable
from paysieve.sources.tables import read_table, write_table

ENTITIES = ("customer", "terminal")


def save_lookup(lookup_df: DataFrame, lookup_dir: str, entity: str) -> DataFrame:
    """Write the 'customer' or 'terminal' lookup to ``lookup_dir``, usually a staging directory, and read it back."""
    table_name = f"{entity}_lookup"
    write_table(
        lookup_df.selectExpr(f"{entity}_id AS entry_id", "*"), lookup_dir, table_name
    )
    return read_table(lookup_df.sparkSession, lookup_dir, table_name).drop("entry_id")


def save_lookups(lookups: Lookups, lookup_dir: str) -> Lookups:
    """Write both lookups to ``lookup_dir``, usually a staging directory, and read them back."""
    written_dfs = run_concurrently(
        lookups.customers.sparkSession,
        lambda: save_lookup(lookups.customers, lookup_dir, "customer"),
        lambda: save_lookup(lookups.terminals, lookup_dir, "terminal"),
    )
    return Lookups(*written_dfs)


def live_lookups(spark: SparkSession, lookup_dir: str) -> SnapshotTable:
    """Return the snapshot table in which a streaming job maintains both lookups."""
    return SnapshotTable(
        spark,
        f"{lookup_dir}/live_lookups",
        schemas.LIVE_LOOKUPS,
        ["entity", "entity_id"],
    )


def read_release_lookup(release: Release, entity: str) -> DataFrame:
    """Read a release's 'customer' or 'terminal' lookup, deduplicated to the earliest entry per id."""
    return deduplicate_lookup(release.table(f"{entity}_lookup"), f"{entity}_id")


def read_release_lookups(release: Release) -> Lookups:
    """Read both lookups from a release, or from the live table if a streaming job maintains one in its directory."""
    live_table = live_lookups(release.spark, release.folder)
    if not exists(release.spark, live_table.folder):
        return Lookups(*(read_release_lookup(release, entity) for entity in ENTITIES))
    live_df = live_table.read()
    customers, terminals = (
        live_df.filter(f"entity = '{entity}'")
        .drop("entity")
        .withColumnRenamed("entity_id", f"{entity}_id")
        for entity in ENTITIES
    )
    return Lookups(customers.select("customer_id", "avg_amount", "tx_count"), terminals)


def load_lookup(spark: SparkSession, lookup_dir: str, entity: str) -> DataFrame:
    """Load the latest 'customer' or 'terminal' lookup from ``lookup_dir``."""
    return read_release_lookup(open_release(spark, lookup_dir), entity)


def load_lookups(spark: SparkSession, lookup_dir: str) -> Lookups:
    """Load the latest lookups from ``lookup_dir``, whether written by a full save, a merge or a streaming job."""
    return read_release_lookups(open_release(spark, lookup_dir))


def snapshot_lookups(lookups: Lookups) -> Lookups:
    """Snapshot both lookups to isolate a long-running job from changes to their source directory."""
    customers, terminals = lookups
    return Lookups(
        *run_concurrently(
            customers.sparkSession, lambda: pin(customers), lambda: pin(terminals)
        )
    )
