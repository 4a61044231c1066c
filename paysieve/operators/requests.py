"""Parse raw scoring request bodies into the nine model input features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.amounts import amount_deviation
from paysieve.functions.json_values import is_blank, lenient_double, lenient_int
from paysieve.operators.decoding import with_json_fields, with_json_members
from paysieve.operators.lookups import Lookups, with_lookup_stats
from paysieve.runtime import fits_broadcast, pin
from paysieve.schemas import SERVING_FEATURES

INVALID_BODY_ERROR = "Invalid or empty JSON body"


class RequestField(NamedTuple):
    """A request field: whether it is an integer, whether the form requires it, and the range the form allows."""

    name: str
    whole: bool
    required: bool = False
    lowest: int | None = None
    highest: int | None = None


# The request schema. Despite its name, customer_tx_count_30d holds the terminal's transaction count.
FIELDS = (
    RequestField("tx_amount", whole=False, required=True, lowest=0),
    RequestField("tx_hour", whole=True, required=True, lowest=0, highest=23),
    RequestField("tx_day_of_week", whole=True, required=True, lowest=0, highest=6),
    RequestField("is_weekend", whole=True, lowest=0, highest=1),
    RequestField("customer_avg_amount_7d", whole=False, required=True, lowest=0),
    RequestField("customer_tx_count_7d", whole=True, required=True, lowest=0),
    RequestField("customer_tx_count_30d", whole=True, required=True, lowest=0),
    RequestField(
        "terminal_fraud_rate", whole=False, required=True, lowest=0, highest=1
    ),
    RequestField("customer_id", whole=True),
    RequestField("terminal_id", whole=True),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)

# Maps each lookup feature to its join key and the request field to fall back on when that key is null.
_LOOKUP_FEATURE_FIELDS = {
    "cust_avg_amount": ("customer_id", "customer_avg_amount_7d"),
    "cust_tx_count": ("customer_id", "customer_tx_count_7d"),
    "terminal_tx_count": ("terminal_id", "customer_tx_count_30d"),
    "terminal_fraud_rate": ("terminal_id", "terminal_fraud_rate"),
}


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``accepted``, the ten fields parsed as numbers, and ``missing_fields``, listing missing required fields.

    A body is accepted if it is a single, strictly valid JSON object with at least one key. Absent or
    unparseable fields are null; only absent or blank fields count as missing.
    """
    numeric_cols = {
        field.name: (lenient_int if field.whole else lenient_double)(
            f"fields.{field.name}"
        )
        for field in FIELDS
    }
    missing_fields = (
        F.when(is_blank(f"fields.{field.name}"), field.name)
        for field in FIELDS
        if field.required
    )
    is_accepted = F.expr(r"fields IS NOT NULL AND NOT body RLIKE r'^\s*+\{\s*+\}'")
    return (
        with_json_fields(requests, "body", FIELD_NAMES)
        .withColumns(
            {
                "accepted": is_accepted,
                **numeric_cols,
                "missing_fields": F.concat_ws(",", *missing_fields),
            }
        )
        .drop("fields")
    )


def materialize_requests(
    parsed_df: DataFrame, needs_body: str = "NOT accepted"
) -> DataFrame:
    """Materialize parsed requests for reuse, keeping the raw body only for rows that match ``needs_body``."""
    return pin(parsed_df.withColumn("body", F.expr(f"IF({needs_body}, body, NULL)")))


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return rejected requests with their raw body and error message."""
    return parsed_df.filter("NOT accepted").selectExpr(
        "request_id", "body", f"'{INVALID_BODY_ERROR}' AS error"
    )


def model_inputs(
    parsed_df: DataFrame, lookups: Lookups | None, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``request_id``, the nine non-null serving features and ``passthrough_cols`` for accepted requests.

    If a request has an id, its lookup statistics (zeros for an unknown id) override any supplied values.
    Otherwise the supplied values are used. Ids are ignored when ``lookups`` is None. An amount deviation
    that overflows is clamped to the largest finite double of the same sign.
    """
    df = parsed_df.filter("accepted").selectExpr(
        "request_id",
        *passthrough_cols,
        "customer_id",
        "terminal_id",
        "coalesce(tx_amount, 0) AS tx_amount",
        "coalesce(tx_hour, 0) AS tx_hour",
        "coalesce(tx_day_of_week, 0) AS tx_dayofweek",
        "coalesce(is_weekend, 0) AS is_weekend",
        *(
            f"{field} AS supplied_{feature}"
            for feature, (_, field) in _LOOKUP_FEATURE_FIELDS.items()
        ),
    )
    if lookups is None:
        feature_exprs = {
            feature: f"supplied_{feature}" for feature in _LOOKUP_FEATURE_FIELDS
        }
    else:
        # Joining large lookups rescans the input to detect hot keys, so materialize it to avoid parsing it again.
        can_broadcast = all(map(fits_broadcast, lookups))
        df = with_lookup_stats(df if can_broadcast else pin(df), lookups)
        feature_exprs = {
            feature: f"IF({key} IS NULL, supplied_{feature}, {feature})"
            for feature, (key, _) in _LOOKUP_FEATURE_FIELDS.items()
        }
    return (
        df.withColumns(
            {
                feature: F.expr(f"coalesce({expr}, 0)")
                for feature, expr in feature_exprs.items()
            }
        )
        .withColumn(
            "amount_deviation", amount_deviation("tx_amount", "cust_avg_amount")
        )
        .selectExpr("request_id", *SERVING_FEATURES, *passthrough_cols)
    )


def _quality_counts_expr(field: RequestField) -> str:
    name = field.name
    bounds = ((field.lowest, "<"), (field.highest, ">"))
    is_out_of_range = " OR ".join(
        f"{name} {op} {bound}" for bound, op in bounds if bound is not None
    )
    n_present = f"count_if(map_contains_key(members, '{name}'))"
    n_non_null = f"count(members['{name}'])"
    return f"""named_struct(
        'field_name', '{name}',
        'n_absent', count(*) - {n_present},
        'n_null', {n_present} - {n_non_null},
        'n_unusable', {n_non_null} - count({name}),
        'n_usable', count({name}),
        'n_out_of_range', count_if({is_out_of_range or "false"}))"""


def field_quality(parsed_df: DataFrame) -> DataFrame:
    """Count absent, null, unparseable, usable and out-of-range values per field across accepted requests."""
    accepted_df = with_json_members(parsed_df.filter("accepted"), "body")
    count_exprs = ", ".join(_quality_counts_expr(field) for field in FIELDS)
    return accepted_df.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )


def daily_lookup_coverage(parsed_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Count requests with a known, unknown or missing id per day and entity type."""
    entity_requests = parsed_df.filter(
        "accepted AND received_at IS NOT NULL"
    ).selectExpr(
        "to_date(received_at) AS request_date",
        "stack(2, 'customer', customer_id, 'terminal', terminal_id) AS (entity, id)",
    )
    customers = lookups.customers.selectExpr(
        "'customer' AS entity", "customer_id AS id", "true AS known"
    )
    terminals = lookups.terminals.selectExpr(
        "'terminal' AS entity", "terminal_id AS id", "true AS known"
    )
    # Aggregate before the join to avoid skew: even a hot key has at most one row per day.
    id_counts = entity_requests.groupBy("request_date", "entity", "id").agg(
        F.expr("count(*) AS calls")
    )
    is_unknown = "id IS NOT NULL AND known IS NULL"
    return (
        id_counts.join(customers.unionByName(terminals), ["entity", "id"], "left")
        .groupBy("request_date", "entity")
        .agg(
            F.expr("sum(IF(known, calls, 0)) AS n_known"),
            F.expr(f"sum(IF({is_unknown}, calls, 0)) AS n_unknown"),
            F.expr(f"count_if({is_unknown}) AS unknown_ids"),
            F.expr("sum(IF(id IS NULL, calls, 0)) AS n_supplied"),
        )
    )
