"""DuckDB SQL equivalents of the sampling jobs."""

from paysieve.plans.features_sql import HISTORY_FEATURES, SPLIT_TRANSACTIONS
from paysieve.schemas import EXTENDED_FEATURES

CHRONOLOGICAL_SPLIT = (
    f"SELECT tx_id, tx_datetime, split_name FROM ({SPLIT_TRANSACTIONS})"
)

CLASS_WEIGHTS = f"""
SELECT tx_id, tx_fraud,
    count(*) FILTER (tx_fraud = 0) OVER () / count(*) OVER (PARTITION BY tx_fraud) AS boost_weight,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY tx_fraud)) AS balanced_weight
FROM ({SPLIT_TRANSACTIONS}) WHERE split_name = 'train' AND tx_fraud IS NOT NULL"""

NEAREST_FRAUDS = f"""
WITH frauds AS (
    SELECT tx_id, [{", ".join(EXTENDED_FEATURES)}]::DOUBLE[] AS vector
    FROM ({HISTORY_FEATURES}) JOIN ({CHRONOLOGICAL_SPLIT}) USING (tx_id)
    WHERE split_name = 'train' AND tx_fraud = 1)
SELECT one.tx_id,
    row_number() OVER (PARTITION BY one.tx_id ORDER BY list_distance(one.vector, other.vector), other.tx_id)::INT
        AS rank_no,
    other.tx_id AS neighbour_tx_id,
    list_distance(one.vector, other.vector) AS distance
FROM frauds one JOIN frauds other ON one.tx_id != other.tx_id
QUALIFY rank_no <= 5"""
