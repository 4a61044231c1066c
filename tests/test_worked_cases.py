"""Test reports against hand-computed results on small synthetic tables, including ties and boundary values."""

import json
from datetime import date, datetime, timedelta

import pytest

from paysieve import schemas
from paysieve.operators.patterns import fraud_scenarios
from paysieve.plans import (
    evaluation,
    explanation,
    exploration,
    lookups,
    requests,
    sampling,
    scoring,
    serving,
)
from paysieve.runtime import create_small_dataframe
from paysieve.schemas import SERVING_FEATURES
from tests.samples import EXAMPLE_NODES, make_payment
from tests.support import collect_by_key, write_tables

MONDAY = date(2025, 3, 3)
SCORES = [
    (1, 1, 0.9),
    (2, 0, 0.8),
    (3, 1, 0.8),
    (4, 1, 0.5),
    (5, 0, 0.5),
    (6, 0, 0.25),
    (7, None, 0.7),
    (8, 1, None),
]

# The single-tree forest scores these payments 0.9, 0.5, 0.5, 0.4 and 0. The first four are in the training period.
PAYMENTS = [
    make_payment(1, "2025-03-03 04:00", 1, 10, 600.0, 1),
    make_payment(2, "2025-03-03 12:00", 2, 10, 200.0, 0),
    make_payment(3, "2025-03-03 12:30", 3, 20, 200.0, 0),
    make_payment(4, "2025-03-03 13:00", 1, 10, 100.0, 0),
    make_payment(5, "2025-03-09 23:59", 4, 20, 20.0, 0),
]
REQUEST_BODIES = [
    {"tx_amount": "x", "tx_hour": 24, "customer_id": 1},
    {"tx_amount": None, "tx_hour": 23, "customer_id": 9},
]


def write_example_tables(spark, data_dir, **overrides):
    default_tables = {
        "card_transactions": PAYMENTS,
        "holdout_scores": [
            (case_id, "model", label, p) for case_id, label, p in SCORES
        ],
        "scoring_requests": [
            (n, datetime(2025, 3, 3), json.dumps(body))
            for n, body in enumerate(REQUEST_BODIES)
        ],
        "customer_lookup": [(1, 1, 10.0, 2)],
        "terminal_lookup": [(1, 10, 5, 1.0, 0.05), (2, 30, 5, 1.0, 0.5)],
        "saved_models": [
            (name, "forest", SERVING_FEATURES, 0.0) for name in ("forest9", "boosted9")
        ],
        "model_nodes": [
            *EXAMPLE_NODES,
            *(("boosted9", *node[1:]) for node in EXAMPLE_NODES),
        ],
    }
    return write_tables(spark, data_dir, **(default_tables | overrides))


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_example_tables(spark, tmp_path_factory.mktemp("worked"))


# Maps each job to (row filter, selected columns, expected rows in sorted order).
CASES = {
    evaluation.confusion_matrix: (
        "true",
        "actual predicted n_rows",
        [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    ),
    evaluation.classification_report: (
        "report_row IN ('Fraud', 'accuracy')",
        "report_row precision_score recall_score f1_score support",
        [("Fraud", 2 / 3, 2 / 3, 2 / 3, 3), ("accuracy", None, None, 4 / 6, 6)],
    ),
    evaluation.roc_curve: (
        "true",
        "point_no threshold fpr tpr",
        [
            (0, None, 0, 0),
            (1, 0.9, 0, 1 / 3),
            (2, 0.8, 1 / 3, 2 / 3),
            (3, 0.5, 2 / 3, 1),
            (4, 0.25, 1, 1),
        ],
    ),
    evaluation.pr_curve: (
        "true",
        "flagged fraud_precision fraud_recall",
        [(0, 1, 0), (1, 1, 1 / 3), (3, 2 / 3, 2 / 3), (5, 3 / 5, 1), (6, 1 / 2, 1)],
    ),
    evaluation.tune_threshold: (
        "true",
        "floor_percent threshold tp fp fn default_fn",
        [(50, 0.5, 3, 2, 0, 1), (80, 0.9, 1, 0, 2, 1), (94, 0.9, 1, 0, 2, 1)],
    ),
    evaluation.missed_frauds: (
        "true",
        "case_id p extra_false_alarms caught_by",
        [(4, 0.5, 1, 0)],
    ),
    evaluation.risk_tier_summary: (
        "true",
        "risk_tier n_rows flagged labelled frauds",
        [
            ("critical", 3, 3, 3, 2),
            ("high", 3, 1, 2, 1),
            ("low", 0, 0, 0, 0),
            ("medium", 1, 0, 1, 0),
        ],
    ),
    exploration.class_distribution: (
        "true",
        "tx_fraud n_rows class_share",
        [(0, 4, 0.8), (1, 1, 0.2)],
    ),
    exploration.fraud_by_weekday_and_hour: (
        "n_rows > 0",
        "tx_dayofweek tx_hour n_rows fraud_rate",
        [(0, 4, 1, 1), (0, 12, 2, 0), (0, 13, 1, 0), (6, 23, 1, 0)],
    ),
    lookups.terminal_lookup_drift: (
        "true",
        "terminal_id drift",
        [(10, "became_risky"), (20, "new"), (30, "gone")],
    ),
    scoring.daily_review_queue: (
        "true",
        "tx_id rank_no p",
        [(1, 1, 0.9), (2, 2, 0.5), (3, 3, 0.5), (4, 4, 0.4), (5, 1, 0)],
    ),
    scoring.daily_model_performance: (
        "true",
        "n_rows flagged tp fp fn tn amount_caught",
        [(1, 0, 0, 0, 0, 1, 0), (4, 1, 1, 0, 0, 3, 600)],
    ),
    scoring.rule_effectiveness: (
        "hits > 0",
        "reason_code hits sole_hits frauds",
        [
            ("high_amount", 1, 0, 1),
            ("no_rule_fired", 1, 1, 0),
            ("odd_hour", 2, 1, 1),
            ("risky_terminal", 3, 2, 1),
        ],
    ),
    # The base value is 0.2. For payment 1, the expected output is 0.6 given amount, 0.26 given hour and 0.9 given both.
    # Across coalitions of hour and terminal, amount's marginal contributions are 0.4, 0.64, 0.16 and 0.4 (mean 0.4).
    explanation.global_attribution: (
        "feature = 'tx_amount'",
        "mean_shap_fraud",
        [(0.4,)],
    ),
    requests.request_field_quality: (
        "field_name IN ('tx_amount', 'tx_hour', 'terminal_id')",
        "field_name n_absent n_null n_unusable n_usable n_out_of_range",
        [
            ("terminal_id", 2, 0, 0, 0, 0),
            ("tx_amount", 0, 1, 1, 0, 0),
            ("tx_hour", 0, 0, 0, 2, 1),
        ],
    ),
    requests.lookup_coverage: (
        "true",
        "entity n_known n_unknown n_supplied",
        [("customer", 1, 1, 0), ("terminal", 0, 0, 2)],
    ),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report_matches_hand_computed_values(spark, worked_dir, job):
    condition, columns, expected = CASES[job]
    rows = sorted(
        job(spark, worked_dir).filter(condition).select(columns.split()).collect()
    )
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def test_class_weights_use_only_training_period(spark, worked_dir):
    weights = collect_by_key(sampling.class_weights(spark, worked_dir), "tx_id")
    assert {tx_id: sorted(row[2:]) for tx_id, row in weights.items()} == {
        1: [2, 3],
        **dict.fromkeys((2, 3, 4), [2 / 3, 1]),
    }


def test_value_at_iqr_fence_is_not_an_outlier(spark, tmp_path):
    rows = [
        make_payment(n, None, amount=amount)
        for n, amount in enumerate([-3.5, 0.0, 1.0, 2.0, 5.0, None])
    ]
    box_stats = exploration.amount_box_stats(
        spark, write_example_tables(spark, tmp_path, card_transactions=rows)
    ).first()
    assert box_stats == (0, 5, 0, 1, 2, 0, 5, 1, 0)


def test_card_precision_deduplicates_customers_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    rows = [
        *PAYMENTS[:2],
        make_payment(3, "2025-03-03 12:30", 3, 20, 200.0, 1),
        PAYMENTS[3],
    ]
    (daily_metrics,) = scoring.daily_card_precision(
        spark, write_example_tables(spark, tmp_path, card_transactions=rows), count=2
    ).collect()
    assert daily_metrics == (MONDAY, 3, 2, 2, 1, 0.5, 0.5)


def test_weekly_fraud_rate_at_threshold_ends_episode(spark, tmp_path):
    weekly_labels = [[1], [1, 0], [1] + [0] * 19, [1]]
    rows = [
        make_payment(
            100 * week + n,
            datetime(2025, 3, 9, 23) + timedelta(weeks=week),
            customer=n,
            fraud=label,
        )
        for week, labels in enumerate(weekly_labels)
        for n, label in enumerate(labels)
    ]
    episodes_df = exploration.risky_terminal_episodes(
        spark, write_example_tables(spark, tmp_path, card_transactions=rows)
    )
    assert sorted(
        episodes_df.select(
            "first_week", "n_weeks", "n_rows", "frauds", "customers_exposed"
        ).collect()
    ) == [
        (MONDAY, 2, 3, 2, 2),
        (MONDAY + timedelta(weeks=3), 1, 1, 1, 1),
    ]


def test_detects_injected_scenarios_without_classifying_small_frauds_as_high_value(
    spark,
):
    legitimate_rows = [
        (customer, terminal, 30.0, 0)
        for customer in range(20)
        for terminal in range(10)
    ]
    frauds_by_scenario = {
        "terminal_compromise": [(customer, 0, 30.0, 1) for customer in range(8)]
        + [(17, 99, 4.0, 1)],
        "leaked_credentials": [(10, terminal, 250.0, 1) for terminal in (1, 2, 3)]
        + [(18, 8, 4.0, 1)],
        "high_value": [(15, 5, 900.0, 1)],
    }
    frauds = [
        (row, scenario) for scenario, rows in frauds_by_scenario.items() for row in rows
    ]
    rows = [
        make_payment(n, "2025-03-03 10:00", *row)
        for n, row in enumerate([row for row, _ in frauds] + legitimate_rows)
    ]
    actual_rows = sorted(
        fraud_scenarios(
            create_small_dataframe(spark, rows, schemas.TRANSACTIONS)
        ).collect()
    )
    assert [row.scenario for row in actual_rows] == [scenario for _, scenario in frauds]


def test_feature_drift_is_null_without_requests(spark, tmp_path):
    drift_df = requests.request_feature_drift(
        spark, write_example_tables(spark, tmp_path, scoring_requests=[])
    )
    assert (
        drift_df.select(
            "history_rows", "live_rows", "stability_index", "drift"
        ).collect()
        == [(5, 0, None, None)] * 9
    )


def test_response_contains_only_finite_numbers(spark, tmp_path):
    body = {
        "tx_amount": 1.7e308,
        "customer_avg_amount_7d": -1.7e308,
        "terminal_fraud_rate": 1e308,
    }
    data_dir = write_example_tables(
        spark, tmp_path, scoring_requests=[(1, None, json.dumps(body))]
    )
    (response,) = serving.write_responses(spark, data_dir).collect()
    assert json.loads(response.response_json)["features_used"][
        "amount_deviation"
    ] == pytest.approx(1.797693e308)
    assert not any(
        token in response.response_json for token in ("Infinity", "∞", "NaN")
    )
