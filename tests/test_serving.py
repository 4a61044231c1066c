"""Tests for request scoring using a single-tree model with known predictions. All request bodies are synthetic."""

import json

import pytest

from paysieve import schemas
from paysieve.operators.lookups import build_lookups
from paysieve.operators.requests import INVALID_BODY_ERROR, parse_bodies
from paysieve.plans import serving
from paysieve.plans.requests import validate_requests
from paysieve.runtime import create_small_dataframe
from paysieve.schemas import SERVING_FEATURES
from paysieve.sources.lookup_store import save_lookups
from tests.samples import EXAMPLE_NODES, EXAMPLE_PAYMENTS
from tests.support import collect_by_key, write_tables

BOUNDARY_VALUES = {
    "tx_amount": 500,
    "tx_hour": 5,
    "tx_day_of_week": 0,
    "customer_avg_amount_7d": 200,
    "customer_tx_count_7d": 1,
    "customer_tx_count_30d": 7,
    "terminal_fraud_rate": 0.05,
}
REQUEST_BODIES = [
    {"tx_amount": 600, "tx_hour": 4, "customer_id": 1, "terminal_id": 20},
    {"tx_amount": 50, "tx_hour": 12, "customer_id": 99, "customer_avg_amount_7d": 40},
    {
        "tx_amount": 50,
        "tx_hour": 22,
        "customer_id": "x",
        "customer_avg_amount_7d": 40,
        "customer_tx_count_7d": "3.9",
    },
    BOUNDARY_VALUES,
    {"tx_amount": "abc", "tx_hour": 23, "customer_id": "1.9", "amount_deviation": 999},
    {"other": 1},
    {},
]


@pytest.fixture(scope="module")
def service_dir(spark, tmp_path_factory):
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("service"),
        scoring_requests=[
            (request_id, None, json.dumps(body))
            for request_id, body in enumerate(REQUEST_BODIES)
        ],
        saved_models=[("forest9", "forest", SERVING_FEATURES, 0.0)],
        model_nodes=EXAMPLE_NODES,
    )
    save_lookups(
        build_lookups(
            create_small_dataframe(spark, EXAMPLE_PAYMENTS, schemas.TRANSACTIONS)
        ),
        data_dir,
    )
    return data_dir


@pytest.fixture(scope="module")
def replies(spark, service_dir):
    return [
        json.loads(row.response_json)
        for row in sorted(serving.write_responses(spark, service_dir).collect())
    ]


def test_response_contains_prediction_attributions_reasons_and_features(replies):
    response = replies[0]
    assert list(response) == [
        *("prediction", "label", "probability", "risk_tier"),
        *("shap_values", "reason_codes", "reasons", "features_used"),
    ]
    assert list(response.values())[:4] == [1, "Fraud", 90.0, "critical"]
    assert response["shap_values"][0] == {
        "feature": "tx_amount",
        "label": "Transaction amount",
        "shap_value": 0.4,
        "input_value": 600.0,
        "direction": "up",
    }
    assert [entry["shap_value"] for entry in response["shap_values"]] == [
        0.4,
        0.18,
        0.12,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [entry["feature"] for entry in response["shap_values"][3:]] == list(
        SERVING_FEATURES[2:8]
    )
    assert response["features_used"] == dict(
        zip(SERVING_FEATURES, [600, 4, 0, 0, 125, 6, 475, 3, 1 / 3])
    )
    assert "33.3%" in response["reasons"][3]


def test_reason_codes_follow_rule_order(replies):
    assert [response["reason_codes"] for response in replies[:-1]] == [
        ["high_amount", "above_usual_spend", "odd_hour", "risky_terminal"],
        ["new_customer"],
        ["no_rule_fired"],
        ["no_rule_fired"],
        ["odd_hour"],
        ["odd_hour", "new_customer"],
    ]
    assert all(
        len(response["reasons"]) == len(response["reason_codes"])
        for response in replies[:-1]
    )


def test_lookups_override_supplied_values_even_for_unknown_ids(replies):
    assert [
        response["features_used"]["amount_deviation"] for response in replies[:-1]
    ] == [475, 50, 10, 300, -125, 0]


def test_rejected_request_returns_only_an_error(replies):
    assert replies[-1] == {"error": INVALID_BODY_ERROR}


def test_rerun_overwrites_responses_and_rejects(spark, service_dir, tmp_path):
    for _ in range(2):
        serving.score_requests(spark, service_dir, str(tmp_path))
        assert serving.write_responses(
            spark, service_dir, str(tmp_path)
        ).count() == len(REQUEST_BODIES)
    assert (
        spark.read.json(str(tmp_path / "responses")).count() == len(REQUEST_BODIES) - 1
    )
    assert spark.read.parquet(str(tmp_path / "rejects.parquet")).collect() == [
        (6, "{}", INVALID_BODY_ERROR)
    ]


def test_incomplete_submissions_are_quarantined(spark, service_dir, tmp_path):
    validate_requests(spark, service_dir, str(tmp_path))
    serving.score_form_submissions(spark, service_dir, str(tmp_path))

    def read_request_ids(table_name):
        return set(
            collect_by_key(
                spark.read.parquet(str(tmp_path / f"{table_name}.parquet")),
                "request_id",
            )
        )

    assert (
        read_request_ids("complete_requests") == read_request_ids("form_answers") == {3}
    )
    assert (
        read_request_ids("held_back_requests")
        == read_request_ids("held_back_submissions")
        == {0, 1, 2, 4, 5}
    )


@pytest.mark.parametrize(
    ("name", "error"), [("boosted16", ValueError), ("absent", LookupError)]
)
def test_incompatible_or_missing_model_fails_fast(
    spark, sample_dir, tmp_path, name, error
):
    requests_path = f"{sample_dir}/scoring_requests.parquet"
    with pytest.raises(error, match=name):
        serving.answer_requests(
            spark, requests_path, sample_dir, sample_dir, str(tmp_path), name
        )
    assert not list(tmp_path.iterdir())


def test_values_are_coerced_leniently(spark):
    expected = {
        "true": (1.0, 1),
        "false": (0.0, 0),
        '"true"': (None, None),
        '"5."': (5.0, 5),
        '"-.5e1"': (-5.0, -5),
        '"\\r\\n-3.9\\t"': (-3.9, -3),
        '"1_000"': (None, None),
        '"1d"': (None, None),
        '"٣"': (None, None),
        '"Infinity"': (None, None),
        "1e999": (None, None),
        "[1]": (None, None),
        "9007199254740993": (2.0**53, 2**53),
        "9223372036854775807": (2.0**63, None),
        "-9223372036854775808": (-(2.0**63), -(2**63)),
    }
    rows = [
        (request_id, None, f'{{"tx_amount":{text},"tx_hour":{text}}}')
        for request_id, text in enumerate(expected)
    ]
    parsed = (
        parse_bodies(create_small_dataframe(spark, rows, schemas.REQUESTS))
        .orderBy("request_id")
        .collect()
    )
    assert {
        text: (row.tx_amount, row.tx_hour) for text, row in zip(expected, parsed)
    } == expected
