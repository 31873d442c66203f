"""Card velocity in order of arrival."""

import time

import numpy as np
import pandas as pd

from revspark.operators.rolling import VELOCITY_NAMES, WINDOWS, arrival_values
from revspark.streaming import jobs


def test_velocity_in_order_of_arrival_equals_brute_force():
    rng = np.random.default_rng(5)
    for spread in (5, 90_000, 2_000_000):
        second, amount = rng.integers(0, spread, 50) + 1_700_000_000, rng.integers(1, 10**9, 50)
        online, merchant = rng.integers(0, 2, 50), rng.integers(0, 6, 50)
        found = arrival_values(second, amount, online, merchant, 10)
        for i in range(10, 50):
            for name, width in WINDOWS.items():
                seen = np.flatnonzero((second[:i] >= second[i] - width) & (second[:i] < second[i]))
                paid = amount[seen] / 1e6
                expected = {
                    "txn_count": len(seen), "amt_sum": paid.sum(), "amt_mean": paid.sum() / max(len(seen), 1), "amt_max": paid.max(initial=0),
                    "amt_std": paid.std() if len(seen) > 1 else 0, "online_count": online[seen].sum(), "unique_merchants": len(set(merchant[seen])),
                }
                for value, right in expected.items():
                    if f"{value}_{name}" in VELOCITY_NAMES:
                        assert np.isclose(found[f"{value}_{name}"][i - 10], right, atol=1e-6)


def test_stream_of_a_busy_card_takes_seconds():
    count = 60_000
    rng = np.random.default_rng(7)
    rows = pd.DataFrame({
        "transaction_id": np.arange(count).astype(str), "user_id": "u", "timestamp": pd.Timestamp("2024-01-01"), "amount": 5.0, "is_online": True,
        "merchant_id": rng.integers(0, 500, count).astype(str), "event_sec": np.arange(count) + 1_700_000_000, "src_file": "f", "src_pos": np.arange(count),
    })

    class State:
        exists = False

        def update(self, kept):
            self.kept = kept

    start = time.process_time()
    (out,) = jobs._velocity_state(("u",), iter([rows]), State())
    assert time.process_time() - start < 15
    assert out["txn_count_7d"].tolist() == list(range(count))
