"""Exact running totals over a global order, without funnelling rows through one task.

A window with ``orderBy`` but no (or a very coarse) ``partitionBy`` moves every row of a group into a
single task. Global ranks, NTILE buckets, ROC/PR curves, Kolmogorov-Smirnov and Wasserstein statistics all
need such running totals, so they share this operator instead:

1. range-partition the rows on (group keys, order keys) - Spark samples the keys, so a key value that holds
   a third of all rows is still split across tasks when a tie-breaking key follows it;
2. sort within partitions and checkpoint the result to the shared checkpoint folder, which freezes the
   partition boundaries (a recomputation after a lost executor reads the same files);
3. one light pass collects, per partition and group, the partial sums and the last order value - a table
   with at most (partitions + groups) rows;
4. a final Arrow-batched pass adds the offsets of all earlier partitions to the in-partition running sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.session import ensure_checkpoint_dir


@dataclass
class RunningTotals:
    """Result of :func:`running_totals`: the frame and, per group key tuple, the grand totals."""

    frame: DataFrame
    totals: dict[tuple, dict[str, float]]

    def total(self, name: str, group: tuple = ()) -> float:
        return self.totals.get(group, {}).get(name, 0.0)


def _norm(key: tuple) -> tuple:
    return tuple(None if (isinstance(k, float) and np.isnan(k)) else k for k in key)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: dict[str, Column],
    group_by: Sequence[str] = (),
    previous_of: str | None = None,
    num_partitions: int | None = None,
    carry: Sequence[str] = (),
) -> RunningTotals:
    """Append inclusive running sums ``name`` for every ``sums`` entry, ordered by ``order_by`` and
    restarted for every ``group_by`` key.

    ``group_by`` columns must be strings or integers. For ``previous_of`` and every ``carry`` column c, a
    column ``prev_<c>`` holds c on the preceding row of the same group (null on the first row) - a LAG that,
    unlike a window, never needs one group in one task. Sums are doubles.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    names = list(sums)
    vcols = [f"__v{i}" for i in range(len(names))]
    group_by = list(group_by)

    staged = df.select("*", *[sums[nm].cast("double").alias(v) for nm, v in zip(names, vcols)])
    keys = [F.col(g) for g in group_by] + list(order_by)
    # Without an explicit count, adaptive execution sizes the range partitions from the data (coalescing only
    # merges neighbouring ranges, so partition order still follows the sort order).
    ranged = staged.repartitionByRange(num_partitions, *keys) if num_partitions else staged.repartitionByRange(*keys)
    staged = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)

    tracked = list(dict.fromkeys(([previous_of] if previous_of else []) + list(carry)))
    lasts = [f"__last{i}" for i in range(len(tracked))]
    fields = [staged.schema[g] for g in group_by]
    meta_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField("__pid", T.IntegerType())]
        + [T.StructField(v, T.DoubleType()) for v in vcols]
        + [T.StructField(name, staged.schema[c].dataType, True) for name, c in zip(lasts, tracked)]
    )

    def partition_summary(batches):
        pid = TaskContext.get().partitionId()
        acc: dict[tuple, list] = {}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if group_by:
                keys_df = pdf[group_by]
                new_group = ~(keys_df == keys_df.shift(1)).all(axis=1).to_numpy()
                new_group[0] = True
                starts = np.flatnonzero(new_group)
                start_keys = [tuple(keys_df.iloc[i]) for i in starts]
            else:
                starts = np.array([0])
                start_keys = [()]
            ends = np.r_[starts[1:] - 1, n - 1]
            vals = pdf[vcols].to_numpy(dtype="float64")
            sums = np.add.reduceat(vals, starts, axis=0) if len(vcols) else np.zeros((len(starts), 0))
            tracked_vals = [pdf[c].to_numpy(dtype=object) for c in tracked]
            for gi, key in enumerate(start_keys):
                cur = acc.setdefault(key, [np.zeros(len(vcols)), None])
                cur[0] = cur[0] + sums[gi]
                if tracked:
                    cur[1] = [a[ends[gi]] for a in tracked_vals]
        rows = []
        for key, (s, last) in acc.items():
            rows.append(list(key) + [pid] + list(s) + (list(last) if tracked else []))
        yield pd.DataFrame(rows, columns=meta_schema.fieldNames())

    meta = staged.mapInPandas(partition_summary, meta_schema).collect()

    # Offsets: for each (group, partition) the sums of that group in all earlier partitions.
    by_group: dict[tuple, list] = {}
    for r in meta:
        key = tuple(r[g] for g in group_by)
        by_group.setdefault(key, []).append(r)
    offsets: dict[tuple, tuple[np.ndarray, object]] = {}
    totals: dict[tuple, dict[str, float]] = {}
    for key, rows in by_group.items():
        run = np.zeros(len(vcols))
        last = None
        for r in sorted(rows, key=lambda x: x["__pid"]):
            offsets[key + (r["__pid"],)] = (run.copy(), last)
            run = run + np.array([r[v] for v in vcols], dtype="float64")
            if tracked:
                last = [r[name] for name in lasts]
        totals[key] = dict(zip(names, run.tolist()))

    out_fields = [f for f in staged.schema.fields if f.name not in vcols]
    out_schema = T.StructType(
        out_fields
        + [T.StructField(nm, T.DoubleType()) for nm in names]
        + [T.StructField(f"prev_{c}", staged.schema[c].dataType, True) for c in tracked]
    )
    keep = [f.name for f in out_fields]

    def apply_offsets(batches):
        pid = TaskContext.get().partitionId()
        state: dict[tuple, tuple[np.ndarray, object]] = {}
        zeros = np.zeros(len(vcols))
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            # Rows arrive sorted by (group, order): a group is a run of equal keys. Python loops only over
            # the group starts of the batch; sums and previous values are vectorised.
            if group_by:
                keys_df = pdf[group_by]
                new_group = ~(keys_df == keys_df.shift(1)).all(axis=1).to_numpy()
                new_group[0] = True
                starts = np.flatnonzero(new_group)
                start_keys = [_norm(tuple(keys_df.iloc[i])) for i in starts]
            else:
                starts = np.array([0])
                start_keys = [()]
            gid = np.cumsum(np.isin(np.arange(n), starts)) - 1
            ends = np.r_[starts[1:] - 1, n - 1]
            base = np.zeros((len(starts), len(vcols)))
            lasts = []
            for gi, key in enumerate(start_keys):
                st, last = state.get(key) or offsets.get(key + (pid,), (zeros, None))
                base[gi] = st
                lasts.append(last)
            vals = pdf[vcols].to_numpy(dtype="float64")
            cum = (pd.DataFrame(vals).groupby(gid).cumsum().to_numpy() if len(vcols) else vals) + base[gid]
            out = pdf[keep].copy()
            for i, nm in enumerate(names):
                out[nm] = cum[:, i]
            tracked_vals = []
            for t, col in enumerate(tracked):
                arr = pdf[col].to_numpy(dtype=object)
                prev = np.empty(n, dtype=object)
                prev[1:] = arr[:-1]
                prev[starts] = [(lst[t] if lst is not None else None) for lst in lasts]
                out[f"prev_{col}"] = pd.Series(prev, index=pdf.index, dtype=object)
                tracked_vals.append(arr)
            for gi, key in enumerate(start_keys):
                e = ends[gi]
                state[key] = (cum[e] if len(vcols) else base[gi], [a[e] for a in tracked_vals] if tracked else None)
            yield out

    frame = staged.mapInPandas(apply_offsets, out_schema)
    return RunningTotals(frame, {_norm(k): v for k, v in totals.items()})


def global_row_number(df: DataFrame, order_by: Sequence[Column], tiebreak: str, name: str = "rn") -> RunningTotals:
    """Row number 1..N over ``order_by`` then ``tiebreak`` ascending (``tiebreak`` must be unique).

    ``totals`` holds N under ``name``.
    """
    rt = running_totals(df, [*order_by, F.col(tiebreak).asc()], {name: F.lit(1)})
    return RunningTotals(rt.frame.withColumn(name, F.col(name).cast("long")), rt.totals)


def ntile_expr(rn: Column, n_rows: int, k: int) -> Column:
    """NTILE(k) of row number ``rn`` among ``n_rows``: the first N mod k buckets get one extra row."""
    q, r = divmod(int(n_rows), k)
    big = r * (q + 1)
    if q == 0:
        return rn.cast("int")
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        F.floor((rn - 1 - big) / q) + r + 1
    ).cast("int")


def quantile_bucket_expr(rn: Column, n_rows: int, k: int) -> Column:
    """Equal-frequency bucket 1..k of a 1-based rank: max(1, ceil((rn-1)·k/(N-1))); 1 when N = 1."""
    if n_rows <= 1:
        return F.lit(1)
    return F.greatest(F.lit(1), F.ceil((rn - 1) * k / (n_rows - 1))).cast("int")


def tile_scores(
    df: DataFrame, specs: dict[str, tuple[str, bool]], id_col: str, k: int = 5, method: str = "ntile"
) -> DataFrame:
    """Per spec ``{score: (column, ascending)}`` a 1..k tile of every row, nulls last, ties by ``id_col``.

    ``method`` 'ntile' gives SQL NTILE buckets; 'qcut' gives equal-frequency buckets of the rank
    (max(1, ceil((rank-1)·k/(N-1)))). The key columns are materialised once and the rankings, which are
    independent, run side by side.
    Returns ``id_col`` plus one column per score.
    """
    from concurrent.futures import ThreadPoolExecutor

    ensure_checkpoint_dir(df.sparkSession)
    keys = df.select(id_col, *{c for c, _ in specs.values()}).checkpoint(eager=True)

    def rank(item):
        name, (col, ascending) = item
        order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
        return name, global_row_number(keys.select(id_col, col), [order], id_col, "_rn")

    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        ranked = list(pool.map(rank, specs.items()))
    out = keys.select(id_col)
    for name, rt in ranked:
        n = int(rt.total("_rn"))
        rn = F.col("_rn")
        expr = ntile_expr(rn, n, k) if method == "ntile" else quantile_bucket_expr(rn, n, k)
        out = out.join(rt.frame.select(id_col, expr.alias(name)), id_col, "left")
    return out
