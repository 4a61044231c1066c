"""DuckDB reference queries for the request jobs."""

from paysieve.operators.requests import FIELD_NAMES, FIELDS
from paysieve.plans.features_sql import (
    DEDUPLICATED_CUSTOMER_LOOKUP,
    SERVING_INPUTS,
    DEDUPLICATED_TERMINAL_LOOKUP,
)
from paysieve.plans.ingestion_sql import json_members_sql, json_member_sql
from paysieve.schemas import SERVING_FEATURES

_DECIMAL_PATTERN = r"[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*"


def _extract_string_sql(name: str) -> str:
    return f"json_extract_string(raw_{name}, '$')"


def _parse_number_sql(name: str, is_integer: bool) -> str:
    number_expr = f"""CASE
        WHEN raw_{name} IN ('true', 'false') THEN (raw_{name} = 'true')::DOUBLE
        WHEN regexp_full_match({_extract_string_sql(name)}, '{_DECIMAL_PATTERN}') THEN TRY_CAST({_extract_string_sql(name)} AS DOUBLE) END"""
    return (
        f"TRY_CAST(trunc({number_expr}) AS BIGINT)"
        if is_integer
        else f"if(isfinite({number_expr}), {number_expr}, NULL)"
    )


def _missing_field_sql(name: str) -> str:
    return f"if(raw_{name} IS NULL OR regexp_full_match({_extract_string_sql(name)}, '\\s*'), '{name}', NULL)"


DECODED_REQUESTS = f"""
SELECT *, coalesce(len(names) > 0, false) AS accepted,
    {", ".join(f"{_parse_number_sql(field.name, field.whole)} AS {field.name}" for field in FIELDS)},
    concat_ws(',', {", ".join(_missing_field_sql(field.name) for field in FIELDS if field.required)}) AS missing_fields
FROM (
    SELECT *, {", ".join(f"{json_member_sql(name)} AS raw_{name}" for name in FIELD_NAMES)}
    FROM ({json_members_sql("scoring_requests", "body")}))"""

PARSED_REQUESTS = (
    f"SELECT request_id, accepted, {', '.join(FIELD_NAMES)} FROM ({DECODED_REQUESTS})"
)

MISSING_FIELDS = f"""
SELECT request_id, missing_fields, missing_fields != '' AS held_back FROM ({DECODED_REQUESTS}) WHERE accepted"""


def request_inputs_sql(
    requests_sql: str,
    customers_sql: str = DEDUPLICATED_CUSTOMER_LOOKUP,
    terminals_sql: str = DEDUPLICATED_TERMINAL_LOOKUP,
) -> str:
    """Build a query that filters decoded requests to the accepted ones and computes their nine serving features."""
    return f"""
    SELECT request_id,
        coalesce(r.tx_amount, 0) AS tx_amount,
        coalesce(r.tx_hour, 0) AS tx_hour,
        coalesce(r.tx_day_of_week, 0) AS tx_dayofweek,
        coalesce(r.is_weekend, 0) AS is_weekend,
        coalesce(if(r.customer_id IS NULL, customer_avg_amount_7d, c.avg_amount), 0) AS cust_avg_amount,
        coalesce(if(r.customer_id IS NULL, customer_tx_count_7d, c.tx_count), 0) AS cust_tx_count,
        coalesce(r.tx_amount, 0) - cust_avg_amount AS amount_deviation,
        coalesce(if(r.terminal_id IS NULL, customer_tx_count_30d, t.tx_count), 0) AS terminal_tx_count,
        coalesce(if(r.terminal_id IS NULL, r.terminal_fraud_rate, t.fraud_rate), 0) AS terminal_fraud_rate
    FROM ({requests_sql}) r
    LEFT JOIN ({customers_sql}) c ON c.customer_id = r.customer_id
    LEFT JOIN ({terminals_sql}) t ON t.terminal_id = r.terminal_id
    WHERE accepted"""


REQUEST_INPUTS = request_inputs_sql(DECODED_REQUESTS)


def _field_quality_sql(name: str, min_value: int | None, max_value: int | None) -> str:
    lower_bound, upper_bound = (
        "NULL" if bound is None else bound for bound in (min_value, max_value)
    )
    return f"""
    SELECT '{name}' AS field_name,
        count(*) FILTER (NOT list_contains(names, '{name}')) AS n_absent,
        count(*) FILTER (list_contains(names, '{name}') AND raw_{name} IS NULL) AS n_null,
        count(*) FILTER (raw_{name} IS NOT NULL AND {name} IS NULL) AS n_unusable,
        count({name}) AS n_usable,
        count(*) FILTER ({name} < {lower_bound} OR {name} > {upper_bound}) AS n_out_of_range
    FROM accepted_requests"""


FIELD_QUALITY = f"""
WITH accepted_requests AS MATERIALIZED (SELECT * FROM ({DECODED_REQUESTS}) WHERE accepted)
{" UNION ALL ".join(_field_quality_sql(field.name, field.lowest, field.highest) for field in FIELDS)}"""


def _lookup_coverage_sql(entity: str) -> str:
    return f"""
    SELECT received_at::DATE AS request_date, '{entity}' AS entity,
        count(*) FILTER (known) AS n_known,
        count(id) FILTER (NOT known) AS n_unknown,
        count(DISTINCT id) FILTER (NOT known) AS unknown_ids,
        count(*) FILTER (id IS NULL) AS n_supplied
    FROM (
        SELECT received_at, {entity}_id AS id,
            EXISTS (SELECT 1 FROM {entity}_lookup saved WHERE saved.{entity}_id = timed.{entity}_id) AS known
        FROM timed)
    GROUP BY request_date"""


LOOKUP_COVERAGE = f"""
WITH timed AS (SELECT * FROM ({DECODED_REQUESTS}) WHERE accepted AND received_at IS NOT NULL)
{_lookup_coverage_sql("customer")} UNION ALL {_lookup_coverage_sql("terminal")}"""

_UNPIVOT_FEATURES = f"unnest({list(SERVING_FEATURES)}) AS feature, unnest([{', '.join(SERVING_FEATURES)}]::DOUBLE[]) AS x"

FEATURE_DRIFT = f"""
WITH inputs AS (
    SELECT {_UNPIVOT_FEATURES}, false AS live FROM ({SERVING_INPUTS})
    UNION ALL SELECT {_UNPIVOT_FEATURES}, true FROM ({REQUEST_INPUTS})),
bins AS (
    SELECT feature, count(*) FILTER (NOT live) + 0.5 AS earlier, count(*) FILTER (live) + 0.5 AS later
    FROM inputs
    GROUP BY feature, CASE
        WHEN feature IN ('tx_hour', 'tx_dayofweek', 'is_weekend') THEN least(greatest(x, -1), 24)
        ELSE sign(x) * floor(2 * ln(1 + abs(x) * if(feature = 'terminal_fraud_rate', 100, 1))) END),
indices AS (
    SELECT feature, sum((q - p) * ln(q / p)) AS divergence
    FROM (
        SELECT feature, earlier / sum(earlier) OVER own AS p, later / sum(later) OVER own AS q
        FROM bins WINDOW own AS (PARTITION BY feature))
    GROUP BY feature)
SELECT feature, count(*) FILTER (NOT live) AS history_rows, count(*) FILTER (live) AS live_rows,
    avg(x) FILTER (NOT live) AS history_mean, avg(x) FILTER (live) AS live_mean,
    if(least(history_rows, live_rows) = 0, NULL, divergence) AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'none' WHEN stability_index < 0.25 THEN 'moderate'
        WHEN stability_index IS NOT NULL THEN 'severe' END AS drift
FROM inputs JOIN indices USING (feature) GROUP BY feature, divergence"""
