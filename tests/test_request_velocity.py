"""Velocity values of live requests against brute force."""

import datetime as dt
import random

import numpy as np
import pytest

from revspark.operators.rolling import VELOCITY_NAMES, WINDOWS
from revspark.plans import fraud_features
from revspark.sources.tables import SCHEMAS, read_table


def expected_values(card, requests):
    """(user, time, arrival) -> the 18 values, from loops over all payments of the card. ``requests`` are accepted rows."""
    counted = {}
    for r in card:
        counted.setdefault(r["transaction_id"], (r["user_id"], r["timestamp"], r["amount"], r["is_online"], r["merchant_id"]))
    for r in sorted(requests, key=lambda r: r["received_at"]):
        counted.setdefault(r["transaction_id"], (r["user_id"], r["txn_ts"], r["amount"], r["is_online"], r["merchant_id"]))
    by_card = {}
    for number, (user, ts, *rest) in counted.items():
        by_card.setdefault(user, []).append((int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // 1), number, *rest))
    out = []
    for r in requests:
        t = int(r["txn_ts"].replace(tzinfo=dt.timezone.utc).timestamp() // 1)
        seen = {n: [p for p in by_card[r["user_id"]] if t - w <= p[0] < t and p[1] != r["transaction_id"]] for n, w in WINDOWS.items()}
        amounts = {n: [p[2] for p in rows] for n, rows in seen.items()}
        values = [len(seen[n]) for n in WINDOWS] + [sum(amounts[n]) for n in WINDOWS]
        values += [np.mean(amounts[n]) if amounts[n] else 0 for n in ("1h", "24h", "7d")]
        values += [max(amounts[n], default=0) for n in ("24h", "7d")] + [np.std(amounts["7d"]) if amounts["7d"] else 0]
        values += [sum(p[3] for p in seen[n]) for n in ("1h", "24h")] + [len({p[4] for p in seen[n]}) for n in ("24h", "7d")]
        out.append((r["user_id"], r["txn_ts"], r["received_at"], *values))
    return sorted(out)


def check(found, expected):
    found = sorted((r["user_id"], r["txn_ts"], r["received_at"], *(r[n] for n in VELOCITY_NAMES)) for r in found)
    assert [row[:3] for row in found] == [row[:3] for row in expected]
    np.testing.assert_allclose([row[3:] for row in found], [row[3:] for row in expected], rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("hot_rows", [10_000, 30])
def test_replays_late_rows_and_hot_card(spark, hot_rows):
    """Made-up payments: one busy card, replays with and without their own time, and ids that are past transactions already."""
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    card = [
        {
            "transaction_id": f"c{k % 290}", "user_id": rng.choice(["fleet", "fleet", "a", "b"]), "merchant_id": f"m{rng.randrange(9)}",
            "amount": rng.choice([5.0, 1e6 - 0.01, round(rng.uniform(1, 90), 2)]), "is_online": rng.random() < 0.5,
            "timestamp": start - dt.timedelta(seconds=rng.randrange(9 * 86_400)),
        }
        for k in range(290)
    ]
    card += card[:5]
    requests = []
    for k in range(250):
        ts = start + dt.timedelta(seconds=rng.randrange(5 * 86_400), microseconds=rng.randrange(10**6))
        requests.append({
            "transaction_id": f"c{k}" if k % 10 == 0 else f"r{k}", "user_id": rng.choice(["fleet", "a", "new"]), "merchant_id": f"m{rng.randrange(9)}",
            "amount": round(rng.uniform(1, 90), 2), "is_online": rng.random() < 0.5, "txn_ts": ts,
            "received_at": ts + dt.timedelta(seconds=rng.choice([1, 1, 7200]), microseconds=k), "accepted": True,
        })
    for k in range(0, 250, 5):
        later = requests[k]["received_at"] + dt.timedelta(minutes=rng.randrange(1, 3000))
        requests.append({**requests[k], "received_at": later, "txn_ts": later if k % 2 else requests[k]["txn_ts"]})
    schema = "transaction_id string, user_id string, merchant_id string, amount double, is_online boolean, "
    card_table = spark.createDataFrame(card, schema + "timestamp timestamp")
    request_table = spark.createDataFrame([*requests, {**requests[0], "accepted": False}], schema + "txn_ts timestamp, received_at timestamp, accepted boolean")
    found = fraud_features.request_velocity(request_table, card_table, hot_rows).collect()
    check(found, expected_values(card, requests))


def test_given_tables(spark, sf001):
    """Every accepted request of the small tables has one row, and a replay changes no other row."""
    card, requests = (read_table(spark, sf001, name) for name in ("card_txns", "score_requests"))
    requests = requests.where("transaction_id is not null")
    validated = fraud_features.validate_requests(requests)
    accepted = [r.asDict() for r in validated.where("accepted").drop("velocity").collect()]
    found = fraud_features.request_velocity(validated, card)
    rows = found.collect()
    users = {r["user_id"] for r in accepted} - {"usr_0000000000"}
    past = [r.asDict() for r in card.select("transaction_id", "user_id", "merchant_id", "amount", "is_online", "timestamp").collect() if r["user_id"] in users]
    assert len(rows) == len(accepted)
    check([r for r in rows if r["user_id"] in users], expected_values(past, [r for r in accepted if r["user_id"] in users]))


def test_requests_without_id_stay_apart(spark):
    empty = {field.name: None for field in SCHEMAS["score_requests"].fields}
    table = spark.createDataFrame([tuple(empty.values())] * 4, SCHEMAS["score_requests"])
    assert fraud_features.validate_requests(table).select("transaction_id").distinct().count() == 4
