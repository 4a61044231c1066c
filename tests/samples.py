"""Small test datasets. All payments, requests and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from paysieve.schemas import PAYMENT_COLUMNS

NAN = float("nan")
BUSY_CUSTOMER, BUSY_TERMINAL = 2**62 + 1, 7


def make_payment(
    tx_id, time, customer=1, terminal=1, amount=10.0, fraud=0, day=None
) -> tuple:
    """Build a transaction row. The file date defaults to the date of its timestamp."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return (
        tx_id,
        time,
        customer,
        terminal,
        amount,
        fraud,
        day or (time.date() if time else date(2025, 3, 1)),
    )


EXAMPLE_PAYMENTS = [
    make_payment(1, "2018-04-01 00:30:00", 1, 10, 10.0, 0),
    make_payment(2, "2018-04-02 05:59:59", 1, 10, 20.0, 0),
    make_payment(3, "2018-04-03 06:00:00", 1, 10, 30.0, 0),
    make_payment(4, "2018-04-07 23:00:00", 1, 20, 40.0, 0),
    make_payment(5, "2018-04-20 12:00:00", 1, 20, 50.0, 0),
    make_payment(6, "2018-05-25 04:00:00", 1, 20, 600.0, 1),
    make_payment(7, "2018-05-26 12:00:00", 2, 30, 0.0, 0),
    make_payment(8, "2018-05-27 12:00:00", 3, 30, None, 1),
    make_payment(9, "2018-05-28 12:00:00", None, 10, 20.0, 0),
    make_payment(10, "2018-05-29 22:00:00", 4, None, 80.0, 0),
]

# A single tree on the serving features that covers all four risk tiers and the p = 0.5 boundary.
EXAMPLE_NODES = [
    ("forest9", 0, 0, 0, 100.0, 1, 2, 100.0, 0.0),
    ("forest9", 0, 1, 8, 0.05, 3, 4, 80.0, 0.0),
    ("forest9", 0, 2, 1, 5.0, 5, 6, 20.0, 0.0),
    ("forest9", 0, 3, -1, 0.0, -1, -1, 60.0, 0.0),
    ("forest9", 0, 4, -1, 0.0, -1, -1, 20.0, 0.4),
    ("forest9", 0, 5, -1, 0.0, -1, -1, 5.0, 0.9),
    ("forest9", 0, 6, -1, 0.0, -1, -1, 15.0, 0.5),
]


def _maybe_missing(rng: random.Random, value, *replacements, share: float = 0.05):
    return rng.choice(replacements or [None]) if rng.random() < share else value


def make_edge_case_payments(count: int = 900, seed: int = 1) -> list[tuple]:
    """Generate payments with a hot customer and terminal, missing values, duplicates and late-arriving rows.

    Some timestamps are an exact number of days apart. They span a daylight saving transition
    and include the skipped hour.
    """
    rng, rows = random.Random(seed), []
    for tx_id in rng.sample(range(-count, 10 * count), count):
        if rows and rng.random() < 0.06:
            rows.append((tx_id, *rng.choice(rows[:3])[1:]))
            continue
        time = datetime(2025, 2, 20, rng.randrange(24), 30) + timedelta(
            rng.randrange(50), 0, rng.choice([0, 0, 1])
        )
        is_fraud = rng.random() < 0.04
        amount = rng.lognormvariate(6 if is_fraud else 3.5, 0.8)
        rows.append(
            make_payment(
                tx_id,
                _maybe_missing(rng, time),
                _maybe_missing(
                    rng, BUSY_CUSTOMER if rng.random() < 0.34 else rng.randrange(60)
                ),
                _maybe_missing(
                    rng, BUSY_TERMINAL if rng.random() < 0.34 else rng.randrange(40)
                ),
                _maybe_missing(rng, amount, None, NAN, 0.0, -amount, 500.0, share=0.1),
                _maybe_missing(rng, int(is_fraud)),
                time.date() + timedelta(_maybe_missing(rng, 0, 1, 9)),
            )
        )
    singletons = [(20 * count, -1.0), (20 * count + 1, 0.0), (20 * count + 2, NAN)]
    return rows + [
        make_payment(key, "2025-03-09 02:30:00", key, key, amount, None)
        for key, amount in singletons
    ]


EDGE_CASE_LINES = [
    None,
    "",
    "[]",
    "null",
    "{}",
    '{"TX_AMOUNT":1',
    '{"TX_AMOUNT":1}{"TX_AMOUNT":2}',
    '{"TX_AMOUNT":1,}',
    '{"TX_AMOUNT":NaN}',
    '{"TX_AMOUNT":1e999}',
    '{"TX_AMOUNT":"5"}',
    '{"TX_AMOUNT":"x","TX_AMOUNT":7,"tx_amount":8}',
    '{"TX_AMOUNT":3,"TX_AMOUNT":null,"file_date":"soon","a.b c":[1]}',
    ' {"TX_DATETIME":" 2025-03-09 02:30:00.5 ","CUSTOMER_ID":7.0,"TX_FRAUD":1.0} ',
    '{"TX_DATETIME":"2025-02-30","CUSTOMER_ID":1.5}',
    '{"TX_DATETIME":"2025-04-09"}',
    '{"TX_DATETIME":"2025-04-09 24:00:00"}',
    '{"TX_DATETIME":"2025-04-09T10:00:00Z"}',
    '{"TX_DATETIME":20250409}',
    '{"CUSTOMER_ID":9223372036854775807,"TERMINAL_ID":1e3}',
    '{"CUSTOMER_ID":9223372036854775808}',
    '{"TX_FRAUD":true}',
    '{"TX_FRAUD":2}',
]

EDGE_CASE_BODIES = [
    None,
    "",
    " { } ",
    "[1]",
    "12",
    '"text"',
    "{'tx_amount':1}",
    '{"tx_amount":1} x',
    '{"tx_amount":1},{"tx_amount":2}',
    '{"tx_amount":1}]',
    '{"other":1}',
    '\n{"tx_amount":" +5 ","tx_hour":"3.9","is_weekend":true,"terminal_fraud_rate":".08"}\t',
    '{"tx_amount":"true","tx_hour":"-1.9","tx_day_of_week":"7d","customer_id":1e30}',
    '{"tx_amount":1,"tx_amount":null,"tx_hour":"  ","TX_HOUR":4,"customer_id ":3}',
    '{"tx_amount":{"a":{"b":1,"b":2},"tx_hour":9},"tx_hour":3,"terminal_id":[7]}',
    '{"tx_amount":"nan","customer_avg_amount_7d":"1e999","customer_tx_count_7d":"007","note":"ねこ"}',
]


def _make_daily_lines(rng: random.Random) -> list[tuple]:
    texts = list(EDGE_CASE_LINES)
    for _, time, customer, terminal, amount, fraud, _ in make_edge_case_payments(
        150, seed=2
    ):
        values = [
            time and time.isoformat(rng.choice(" T")),
            customer,
            terminal,
            amount,
            fraud,
        ]
        texts.append(json.dumps(dict(zip(map(str.upper, PAYMENT_COLUMNS), values))))
    lines = [
        (line_id, date(2025, 4, rng.choice([8, 9, 28, 29])), text)
        for line_id, text in enumerate(texts)
    ]
    return [
        *lines,
        (-1, date(2025, 4, 1), "a day that came again without one good line"),
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    bodies = list(EDGE_CASE_BODIES)
    for _ in range(150):
        fields = {
            "tx_amount": round(rng.lognormvariate(4.5, 1.2), 2),
            "tx_hour": rng.randrange(26),
            "tx_day_of_week": rng.randrange(7),
            "is_weekend": rng.randrange(2),
            "customer_avg_amount_7d": rng.choice([0, 31.25, 80.00005]),
            "customer_tx_count_7d": rng.randrange(-1, 9),
            "customer_tx_count_30d": rng.randrange(300),
            "terminal_fraud_rate": rng.choice([0, 0.05, 0.0625, 1.5]),
        }
        if rng.random() < 0.6:
            fields["customer_id"] = rng.randrange(70)
            fields["terminal_id"] = rng.choice([BUSY_TERMINAL, rng.randrange(50)])
        bodies.append(
            json.dumps(
                {
                    key: _maybe_missing(rng, value, None, "", "n/a")
                    for key, value in fields.items()
                }
            )
        )
    times = (
        datetime(2025, 3, 9) + timedelta(minutes=rng.randrange(3000)) for _ in bodies
    )
    requests = [
        (i, _maybe_missing(rng, time), body)
        for i, (time, body) in enumerate(zip(times, bodies))
    ]
    return requests + rng.choices(requests, k=20)


def _make_holdout_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for case_id in range(400):
        label = int(rng.random() < 0.15)
        scores = {
            "fine": rng.betavariate(1 + 3 * label, 3),
            "Coarse": rng.choice([0, 0.25, 0.5, 0.8, label, label]),
        }
        scores |= (
            {"no_fraud": rng.random() / 3}
            if label == 0
            else {"only_fraud": rng.random()}
        )
        rows += [
            (case_id, name, _maybe_missing(rng, label), _maybe_missing(rng, float(p)))
            for name, p in scores.items()
        ]
    return [
        *rows,
        *rng.choices(rows, k=60),
        (1, "unlabelled", None, 0.9),
        (1, "unscored", 1, None),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every non-model table, covering the data quality issues the jobs must handle."""
    rng = random.Random(3)

    def random_mean():
        return _maybe_missing(rng, rng.uniform(5, 90), None, NAN, 0.0, share=0.25)

    def random_count():
        return _maybe_missing(rng, rng.randrange(1, 200), None, 0, -2, share=0.25)

    entry_ids = rng.sample(range(1000), 90)
    return {
        "card_transactions": make_edge_case_payments(),
        "daily_file_lines": _make_daily_lines(rng),
        "scoring_requests": _make_requests(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "customer_lookup": [
            (
                entry,
                _maybe_missing(rng, rng.randrange(10, 80)),
                random_mean(),
                random_count(),
            )
            for entry in entry_ids
        ],
        "terminal_lookup": [
            (
                entry,
                _maybe_missing(rng, rng.randrange(5, 50)),
                random_count(),
                random_mean(),
                _maybe_missing(rng, rng.random() / 9, None, NAN),
            )
            for entry in entry_ids
        ],
    }
