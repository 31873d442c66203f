"""Values over each key's recent past: counts, sums, extremes and distinct merchants in rolling event-time windows.

A row of key u at second t looks back over u's events with t - w <= second < t, for several lengths w. Rows in the same second never see each
other, so the order among ties does not matter. A row may be an event, a question that is answered, or both.

Rows are shuffled once and sorted by key and second. A task then answers all questions of many keys at once with numpy, in time that grows with
the number of rows and not with what the windows hold:

* a window is a run of events whose ends are found by binary search; counts and sums are differences of running sums. Amounts are whole
  millionths, so these differences are exact;
* the highest amount comes from the maxima of two overlapping runs of 2^k events each;
* a merchant counts from the second after a visit until its next visit or until the visit leaves the window, whichever comes first. Their number is
  the number of visits so far less the number of such ends so far.

Hot keys. Keys with more than ``hot_rows`` rows are split into time chunks of ``chunk_seconds`` (default: one longest window); every
event of such a key is also copied, as context only, into the chunks whose windows can reach it. Each task then holds at most one chunk plus the
longest window of one key, and the result is identical to the unsplit computation. It answers rows as they arrive and holds only the numbers of earlier
events, not their other columns.

Only what the values come from goes through Python. Other columns stay in Spark, which leaves those out of the shuffle that nobody reads later.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Window lengths of the card velocity features, in seconds.
WINDOWS = {"1h": 3600, "6h": 21600, "24h": 86400, "7d": 604800}
# Largest number of hot keys shipped to every task as a broadcast; beyond it the list is joined normally.
MAX_BROADCAST_HOT_KEYS = 100_000


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (floored)."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("long")


def with_time_chunks(
    df: DataFrame, key: str, sec_col: str, max_window: int, hot_rows: int, chunk_seconds: int
) -> DataFrame:
    """Add ``_chunk`` (partition sub-key) and ``_target`` (False on context copies)."""
    counts = df.groupBy(key).count().where(F.col("count") > hot_rows).select(key, F.lit(True).alias("_hot"))
    n_hot = counts.count()
    hot = F.broadcast(counts) if n_hot <= MAX_BROADCAST_HOT_KEYS else counts
    marked = df.join(hot, key, "left")
    reach = math.ceil(max_window / chunk_seconds)
    own = F.floor(F.col(sec_col) / chunk_seconds).cast("long")
    # Hot rows: own chunk as target plus `reach` context copies; other rows: one target row in chunk 0.
    offsets = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(reach))).otherwise(F.array(F.lit(0)))
    return (
        marked.withColumn("_off", F.explode(offsets))
        .withColumn("_chunk", F.when(F.col("_hot"), own + F.col("_off")).otherwise(F.lit(0).cast("long")))
        .withColumn("_target", F.col("_off") == 0)
        .drop("_hot", "_off")
    )


VELOCITY_NAMES = (
    [f"txn_count_{n}" for n in WINDOWS] + [f"amt_sum_{n}" for n in WINDOWS]
    + ["amt_mean_1h", "amt_mean_24h", "amt_mean_7d", "amt_max_24h", "amt_max_7d", "amt_std_7d",
       "online_count_1h", "online_count_24h", "unique_merchants_24h", "unique_merchants_7d"]
)


def range_maximum(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The highest of ``values[start:end]`` for each pair of places; the lowest possible number where the run is empty."""
    out = np.full(len(start), np.iinfo(np.int64).min)
    size = end - start
    level = np.frexp(np.maximum(size, 0).astype(np.float64))[1] - 1
    for k in range(level.max(initial=-1) + 1):
        at = np.flatnonzero((level == k) & (size > 0))
        out[at] = np.maximum(values[start[at]], values[end[at] - (1 << k)])
        values = np.maximum(values[: -(1 << k)], values[1 << k :])
    return out


def _axis(group: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Seconds on one line on which no window reaches from one group (in order) into another."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    last = np.append(first[1:], len(group)) - 1
    room = second[last] - second[first] + 2 * max(WINDOWS.values()) + 2
    return second + np.repeat(np.cumsum(room) - room - second[first], last - first + 1)


def _own_events(group: np.ndarray, ids: np.ndarray, event: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each question the place among the events of the one with its id in its group; -1 where there is none."""
    keys = group * (int(ids.max(initial=0)) + 2) + ids + 1
    known = np.argsort(keys[event], kind="stable")
    ordered = np.append(keys[event][known], -1)
    place = np.searchsorted(ordered[:-1], keys[asked])
    return np.where((ordered[place] == keys[asked]) & (ids[asked] >= 0), np.append(known, -1)[place], -1)


def window_values(
    group: np.ndarray, second: np.ndarray, amount: np.ndarray, online: np.ndarray, merchant: np.ndarray, event: np.ndarray, asked: np.ndarray,
    ids: np.ndarray | None = None,
) -> dict[str, np.ndarray]:
    """The values ``VELOCITY_NAMES`` for the rows ``asked``, from the rows ``event`` of their group; rows are in order of group and second.

    Amounts are in millionths; a merchant below 0 is unknown and not counted. With ``ids`` a question leaves out the event that has its own id.
    """
    axis = _axis(group, second)
    at, amount, online, merchant, t = axis[event], amount[event], online[event], merchant[event], axis[asked]
    end = np.searchsorted(at, t)
    own = np.full(len(t), -1) if ids is None else _own_events(group, ids, event, asked)
    high, low = amount >> 20, amount & ((1 << 20) - 1)
    running = {
        name: np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        for name, values in {"sum": amount, "online": online, "high": high * high, "mixed": high * low, "low": low * low}.items()
    }
    order = np.lexsort((at, merchant))
    follows = np.flatnonzero(merchant[order][1:] == merchant[order][:-1])
    before, after = np.full(len(at), -(1 << 62)), np.full(len(at), 1 << 62)
    before[order[follows + 1]], after[order[follows]] = at[order[follows]], at[order[follows + 1]]
    out = {}
    for name, width in WINDOWS.items():
        start = np.searchsorted(at, t - width)
        inside = (own >= start) & (own < end)
        # The window without the own event: up to it, and on from the next.
        middle, rest = np.where(inside, own, end), np.where(inside, own + 1, end)
        total = {key: sums[middle] - sums[start] + sums[end] - sums[rest] for key, sums in running.items()}
        count = end - start - inside
        some = np.maximum(count, 1)
        out[f"txn_count_{name}"], out[f"amt_sum_{name}"], out[f"online_count_{name}"] = count, total["sum"] / 1e6, total["online"]
        out[f"amt_mean_{name}"] = total["sum"] / 1e6 / some
        if name in ("24h", "7d"):
            highest = np.maximum(range_maximum(amount, start, middle), range_maximum(amount, rest, end))
            out[f"amt_max_{name}"] = np.where(count > 0, highest, 0) / 1e6
            gone = np.sort(np.where(merchant < 0, at, np.minimum(after, at + width)))
            only = inside & (merchant[own] >= 0) & (before[own] < t - width) & (after[own] >= t) if len(at) else inside
            out[f"unique_merchants_{name}"] = end - np.searchsorted(gone, t) - only
    lowest = -np.maximum(range_maximum(-amount, start, middle), range_maximum(-amount, rest, end))
    out["amt_std_7d"] = _deviation(count, total, highest != lowest)
    return {name: out[name].astype(np.float64) for name in VELOCITY_NAMES}


def _deviation(count: np.ndarray, total: dict[str, np.ndarray], differ: np.ndarray) -> np.ndarray:
    """Standard deviation of amounts from their number, their sum and the parts of the sum of their squares."""
    some = np.maximum(count, 1)
    squares = total["high"].astype(np.longdouble) * 2.0**40 + total["mixed"].astype(np.longdouble) * 2.0**21 + total["low"]
    spread = np.maximum(squares * some - total["sum"].astype(np.longdouble) ** 2, 0)
    return np.where((count > 1) & differ, np.sqrt(spread) / some / 1e6, 0)


def _earlier_runs(place: np.ndarray, second: np.ndarray, asked: np.ndarray) -> Iterator[tuple]:
    """Cut the rows before each of the places ``asked`` into runs of 1, 2, 4, ... places, at most one of each length.

    For each length: which questions have such a run, the order of the rows by run and second, and a function that finds in this order where a
    second of each question's run begins. Sorting runs again as they double makes the time n log² n at most, whatever the order of arrival.
    """
    reach = max(WINDOWS.values()) + 2
    base = int(second.min(initial=0)) - reach
    span = int(second.max(initial=0)) - base + reach
    order = np.arange(len(place))
    for k in range(int(asked.max(initial=0)).bit_length()):
        key = (place >> k) * span + second - base
        order = order[np.argsort(key[order], kind="stable")]
        some = np.flatnonzero(asked >> k & 1)
        run = ((asked[some] >> k) - 1) * span - base
        yield some, order, lambda t, keys=key[order], run=run: np.searchsorted(keys, run + t)


def _merchants_seen(second: np.ndarray, merchant: np.ndarray, width: int, t: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Different merchants in the last ``width`` seconds before ``t``, among the rows before the places ``asked``.

    What decides for a merchant is which of its visits in the window arrived first. This changes only when a visit enters or leaves the window;
    each change adds the merchant from the new place on and takes it away from the old one."""
    order = np.lexsort((second, merchant))
    span = int(second.max(initial=0)) - int(second.min(initial=0)) + 2 * width + 4
    line = merchant[order] * span + second[order] - int(second.min(initial=0)) + width + 1
    change = np.unique(np.concatenate([line + 1, line + width + 1]))
    earliest = -range_maximum(-order, np.searchsorted(line, change - width), np.searchsorted(line, change))
    before = np.append(np.iinfo(np.int64).max, earliest[:-1])
    # A merchant's last change leaves its window empty, so what was before the next merchant's first one never counts.
    none = len(second)
    earliest, before = (np.where((p < 0) | (p > none), none, p) for p in (earliest, before))
    moved = np.flatnonzero(earliest != before)
    at = change[moved] % span + int(second.min(initial=0)) - width - 1
    place, at = np.concatenate([earliest[moved], before[moved]]), np.tile(at, 2)
    weight = np.repeat([1, -1], len(moved))
    known = place < none
    place, at, weight = place[known], at[known], weight[known]
    seen = np.zeros(len(t), np.int64)
    for some, order, begin in _earlier_runs(place, at, asked):
        running = np.append(0, np.cumsum(weight[order]))
        seen[some] += running[begin(t[some] + 1)] - running[begin(np.full(len(some), at.min(initial=0)))]
    return seen


def arrival_values(second: np.ndarray, amount: np.ndarray, online: np.ndarray, merchant: np.ndarray, first: int) -> dict[str, np.ndarray]:
    """The values ``VELOCITY_NAMES`` of one card's rows from ``first`` on, each from the rows that stand before it. Rows are in order of arrival,
    their seconds in any order. Amounts are in millionths."""
    asked, t = np.arange(first, len(second)), second[first:]
    high, low = amount >> 20, amount & ((1 << 20) - 1)
    parts = {"count": np.ones_like(amount), "sum": amount, "online": online, "high": high * high, "mixed": high * low, "low": low * low}
    total = {name: {part: np.zeros(len(t), np.int64) for part in parts} for name in WINDOWS}
    extreme = {name: np.full(len(t), np.iinfo(np.int64).min) for name in ("24h", "7d", "lowest")}
    for some, order, begin in _earlier_runs(np.arange(len(second)), second, asked):
        running = {part: np.append(0, np.cumsum(values[order])) for part, values in parts.items()}
        ordered, end = amount[order], begin(t[some])
        for name, width in WINDOWS.items():
            start = begin(t[some] - width)
            for part in parts if name == "7d" else ("count", "sum", "online"):
                total[name][part][some] += running[part][end] - running[part][start]
            if name in extreme:
                extreme[name][some] = np.maximum(extreme[name][some], range_maximum(ordered, start, end))
        extreme["lowest"][some] = np.maximum(extreme["lowest"][some], range_maximum(-ordered, start, end))
    out = {}
    for name, sums in total.items():
        out[f"txn_count_{name}"], out[f"amt_sum_{name}"], out[f"online_count_{name}"] = sums["count"], sums["sum"] / 1e6, sums["online"]
        out[f"amt_mean_{name}"] = sums["sum"] / 1e6 / np.maximum(sums["count"], 1)
        if name in extreme:
            out[f"amt_max_{name}"] = np.where(sums["count"] > 0, extreme[name], 0) / 1e6
            out[f"unique_merchants_{name}"] = _merchants_seen(second, merchant, WINDOWS[name], t, asked)
    out["amt_std_7d"] = _deviation(total["7d"]["count"], total["7d"], extreme["7d"] != -extreme["lowest"])
    return {name: out[name].astype(np.float64) for name in VELOCITY_NAMES}


#: What the values of a row come from; ``_own`` only where rows leave out their own event.
HELPERS = ["_key", "_chunk", "_sec", "_amount", "_online", "_merchant", "_event", "_target", "_own"]


def _codes(column: pa.Array) -> np.ndarray:
    """A number for each different value; -1 for null."""
    return column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def _groups(batch: pa.RecordBatch) -> np.ndarray:
    """The number of each row's group, in order."""
    new = (np.diff(_codes(batch.column("_key")), prepend=-2) != 0) | (np.diff(batch.column("_chunk").to_numpy(), prepend=-1) != 0)
    new[0] = True
    return np.cumsum(new)


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).cast(pa.int64()).fill_null(0).to_numpy()


def answered(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows with ``_target``: their columns ``kept`` and ``VELOCITY_NAMES``. Rows arrive in order of ``_key``, ``_chunk`` and ``_sec``.

    A row needs none that come after it, so a group is answered while it arrives. Of what is answered only the events that later windows can reach
    stay, without the columns ``kept``.
    """
    past, held = None, []

    def answer() -> Iterator[pa.RecordBatch]:
        nonlocal past
        new = pa.concat_batches(held)
        held.clear()
        helper = new.select([name for name in new.schema.names if name not in kept])
        before = past.num_rows if past else 0
        if past:
            helper = pa.concat_batches([past, helper])
        group, second, event = _groups(helper), _numbers(helper, "_sec"), _numbers(helper, "_event") > 0
        asked = np.flatnonzero(_numbers(new, "_target"))
        if len(asked):
            values = window_values(
                group, second, _numbers(helper, "_amount"), _numbers(helper, "_online"), _codes(helper.column("_merchant")), np.flatnonzero(event),
                asked + before, _codes(helper.column("_own")) if "_own" in helper.schema.names else None,
            )
            rows = new.select(kept).take(pa.array(asked))
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, values.values())], names=[*kept, *values])
        past = helper.filter(pa.array(event & (group == group[-1]) & (second >= second[-1] - max(WINDOWS.values()))))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            # Earlier events are gone through again for each answer, so many of them wait for more new rows.
            if past is None or 4 * sum(b.num_rows for b in held) >= past.num_rows:
                yield from answer()
    if held:
        yield from answer()


def _in_place(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The values of every row as a structure, null for rows without ``_target``; columns as in ``HELPERS``."""
    waiting: list[pa.Array] = []

    def arriving() -> Iterator[pa.RecordBatch]:
        for columns in batches:
            batch = pa.RecordBatch.from_arrays(list(columns), names=HELPERS[: len(columns)])
            waiting.append(batch.column("_target"))
            yield batch

    for found in answered(arriving(), ["_target"]):
        target = pa.concat_arrays(waiting).fill_null(False).to_numpy(zero_copy_only=False)
        waiting.clear()
        values = pa.StructArray.from_arrays(found.columns[1:], names=VELOCITY_NAMES)
        yield values.take(pa.array(np.cumsum(target) - 1, mask=~target))
    if waiting:
        yield pa.nulls(sum(map(len, waiting)), pa.struct([(name, pa.float64()) for name in VELOCITY_NAMES]))


def add_velocity(
    df: DataFrame,
    key: str = "user_id",
    ts: str = "timestamp",
    amount: str = "amount",
    online: str = "is_online",
    merchant: str = "merchant_id",
    hot_rows: int = 10_000,
    chunk_seconds: int = 604_800,
    event: Column | None = None,
    asked: Column | None = None,
    own_id: str | None = None,
) -> DataFrame:
    """``df`` with the 18 velocity columns appended, repeated rows included.

    Only rows with ``event`` count for others, and only rows with ``asked`` are returned (default: all rows do both). With ``own_id`` an
    event is left out of the values of rows that have the same value there.
    """
    second = epoch_seconds(F.col(ts)).alias("_sec")
    marked = df.select("*", second, (F.lit(True) if event is None else event).alias("_event"), (F.lit(True) if asked is None else asked).alias("_asked"))
    rows = with_time_chunks(marked, key, "_sec", max(WINDOWS.values()), hot_rows, chunk_seconds)
    rows = rows.withColumn("_target", F.col("_target") & F.col("_asked")).where("_event or _target")
    # Rows that only others look back on need no more than the columns that the values come from.
    looked_at = {key, ts, amount, online, merchant, own_id}
    kept = [F.col(name) if name in looked_at else F.when(F.col("_target"), F.col(name)).alias(name) for name in df.columns]
    rows = rows.select(*kept, "_event", "_chunk", "_target").repartition(key, "_chunk").select("*", second).sortWithinPartitions(key, "_chunk", "_sec")

    helpers = [
        F.col(key), "_chunk", "_sec", (F.col(amount).cast("decimal(18,6)") * 1_000_000).cast("long"), F.col(online).cast("int"), merchant,
        "_event", "_target", *([own_id] if own_id else []),
    ]
    schema = T.StructType([T.StructField(name, T.DoubleType()) for name in VELOCITY_NAMES])
    # The values depend on the rows before, so no filter may move ahead of them.
    values = F.arrow_udf(_in_place, schema).asNondeterministic()
    return rows.select("*", values(*helpers).alias("_values")).where("_target").select(*df.columns, "_values.*")
