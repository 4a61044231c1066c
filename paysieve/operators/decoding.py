"""Parse a column of raw JSON once per row, without failing on malformed input.

Spark's parser has fixed limits: about 1,000 nesting levels, 1,000 digits per number and 50,000 characters per key.
Input that exceeds them is treated as malformed, so it is rejected or quarantined with its raw text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.json_values import parse_strict_object
from paysieve.runtime import DUPLICATE_KEYS_SETTING


def with_json_fields(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Add ``fields``: a struct with a ``variant`` per key, or null unless ``json_col`` is one strict JSON object.

    Keys match exactly, duplicate keys keep their last value and missing keys are null. Sessions created by paysieve
    already set :data:`DUPLICATE_KEYS_SETTING`; for other sessions it is enabled here unless explicitly configured.
    """
    if df.sparkSession.conf.get(DUPLICATE_KEYS_SETTING, None) is None:
        df.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    schema = f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
    # Exploding the one-element array blocks predicate pushdown, which would parse the JSON a second time.
    return df.withColumn(
        "fields", F.explode_outer(parse_strict_object(json_col, schema, keys[0]))
    )


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``members``: a map of each top-level key to its last value as a string, or null for an invalid object."""
    parsed = F.explode_outer(
        parse_strict_object(json_col, "map<string, string>", "end")
    )
    deduplicated_sql = """map_from_entries(filter(
        map_entries(members),
        (entry, index) -> array_position(reverse(map_keys(members)), entry.key) = size(members) - index))"""
    members_sql = f"IF(size(array_distinct(map_keys(members))) = size(members), members, {deduplicated_sql})"
    return df.withColumn("members", parsed).withColumn("members", F.expr(members_sql))
