"""DuckDB reference queries for the explanation jobs, using the subset definition of Shapley values."""

from collections.abc import Sequence

from paysieve.plans.features_sql import HISTORY_FEATURES, SERVING_INPUTS
from paysieve.plans.scoring_sql import scored_rows_sql
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES


def attributions_sql(
    input_query: str,
    key: str,
    model_name: str,
    features: Sequence[str] = SERVING_FEATURES,
) -> str:
    """Build a query for ``feature_no``, ``feature``, ``input`` and ``shap`` per distinct ``key`` and feature."""
    return f"""
    WITH RECURSIVE
    explained AS MATERIALIZED (
        SELECT DISTINCT {key} AS id, unnest(range({len(features)})) AS feature_no,
            unnest({list(features)}) AS feature, unnest([{", ".join(features)}]::DOUBLE[]) AS input
        FROM ({input_query})),
    nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
    ancestors AS (
        SELECT tree_no * 10000 + node_no AS leaf, leaf_value AS worth, tree_no, node_no, cover,
            NULL::INT AS feature_no, NULL::DOUBLE AS above, NULL::DOUBLE AS up_to, 1::DOUBLE AS share
        FROM nodes WHERE feature_no < 0
        UNION ALL
        SELECT leaf, worth, parent.tree_no, parent.node_no, parent.cover, parent.feature_no,
            if(right_no = child.node_no, threshold, '-inf'), if(left_no = child.node_no, threshold, 'inf'),
            child.cover / parent.cover
        FROM ancestors child
        JOIN nodes parent ON parent.tree_no = child.tree_no AND child.node_no IN (left_no, right_no)),
    conditions AS MATERIALIZED (
        SELECT leaf, worth, feature_no, max(above) AS above, min(up_to) AS up_to, product(share) AS share,
            1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature_no) - 1) AS flag,
            count(*) OVER (PARTITION BY leaf) AS width
        FROM ancestors WHERE feature_no IS NOT NULL GROUP BY leaf, worth, feature_no),
    patterns AS MATERIALIZED (
        SELECT id, leaf, bit_or(if(input > above AND input <= up_to, flag, 0)) AS met
        FROM explained JOIN conditions USING (feature_no) GROUP BY id, leaf),
    subsets AS (
        SELECT leaf, met, known, any_value(worth) * product(if(known & flag = 0, share, sign(met & flag))) AS payoff
        FROM (SELECT DISTINCT leaf, met FROM patterns)
        JOIN (SELECT *, unnest(range(1 << width)) AS known FROM conditions) USING (leaf)
        GROUP BY leaf, met, known),
    parts AS (
        SELECT leaf, met, feature_no,
            sum(if(known & flag = 0, -payoff, payoff)
                * gamma(bit_count(known | flag)) * gamma(width - bit_count(known | flag) + 1) / gamma(width + 1))
                AS part
        FROM subsets JOIN conditions USING (leaf) GROUP BY leaf, met, feature_no),
    totals AS (SELECT id, feature_no, sum(part) AS total FROM patterns JOIN parts USING (leaf, met) GROUP BY ALL)
    SELECT id AS {key}, feature_no, feature, input,
        coalesce(total, 0) / (
            SELECT if(model_kind = 'forest', (SELECT count(DISTINCT tree_no) FROM nodes), 1)
            FROM saved_models WHERE model_name = '{model_name}') AS shap
    FROM explained LEFT JOIN totals USING (id, feature_no)"""


def ranked_attributions_sql(attributions_query: str, key: str, decimals: int) -> str:
    """Build a query that adds rounded ``shap_value`` and ``input_value``, and ``rank_no`` by absolute SHAP value."""
    return f"""
    SELECT *, round(shap, {decimals}) AS shap_value, round(input + sign(input) * 1e-9, 4) AS input_value,
        row_number() OVER (PARTITION BY {key} ORDER BY abs(round(shap, {decimals})) DESC, feature_no)::INT AS rank_no
    FROM ({attributions_query})"""


FOREST_SHAPLEY_VALUES = f"""
SELECT tx_id,
    (SELECT avg(mean) FROM (
        SELECT sum(cover * leaf_value) / sum(cover) AS mean FROM model_nodes
        WHERE model_name = 'forest9' AND feature_no < 0 GROUP BY tree_no)) AS base_value,
    p,
    {", ".join(f"max(shap) FILTER (feature = '{name}') AS shap_{name}" for name in SERVING_FEATURES)}
FROM ({attributions_sql(SERVING_INPUTS, "tx_id", "forest9")}) JOIN ({scored_rows_sql(SERVING_INPUTS, "forest9")}) USING (tx_id)
GROUP BY tx_id, p"""

_FLAGGED = f"SELECT * FROM ({scored_rows_sql(HISTORY_FEATURES, 'boosted16', EXTENDED_FEATURES)}) WHERE p > 0.5"

RANKED_ATTRIBUTIONS = f"""
SELECT tx_id, feature, rank_no, shap_value, input_value
FROM ({ranked_attributions_sql(attributions_sql(_FLAGGED, "tx_id", "boosted16", EXTENDED_FEATURES), "tx_id", 6)})"""

GLOBAL_ATTRIBUTION = f"""
SELECT feature, avg(abs(shap)) AS mean_abs_shap, avg(shap) FILTER (tx_fraud = 1) AS mean_shap_fraud,
    count(*) FILTER (place = 1) AS top_count,
    row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature_no)::INT AS rank_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY abs(shap) DESC, feature_no) AS place
    FROM ({attributions_sql(SERVING_INPUTS, "tx_id", "boosted9")}))
JOIN card_transactions USING (tx_id)
RIGHT JOIN (SELECT unnest({list(SERVING_FEATURES)}) AS feature, unnest(range(9)) AS feature_no)
    USING (feature, feature_no)
GROUP BY feature, feature_no"""
