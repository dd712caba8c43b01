"""Days on which a unit's level of spending changed for good.

A unit's daily totals are cut into runs so that the squared deviations from each
run's mean, plus a price for every cut, are least.  The best cut of every tail of the
series is found from the back, with sums over prefixes.  A series has one value a
day, so a unit is a small piece of work, and units are spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this share of the series' total variation count as equal.
TIE = 1e-9


def level_shifts(y: np.ndarray, min_run: int = 7, price: float = 3.0) -> list[int]:
    """The positions at which new runs begin.

    A cut costs ``price * v * ln(n)``, v being half the mean squared step between
    neighbours.  Of equally good ways, the one with fewer cuts, then with earlier ones, wins.
    """
    n = len(y)
    if n < 2 * min_run or (y == y[0]).all():
        return []
    y = y - y.mean()
    cut = price * (np.diff(y) ** 2).sum() / (2 * (n - 1)) * np.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (y, y * y))
    tie = TIE * squares[-1]
    # cost[i], cuts[i] and then[i]: the best way to divide what follows from i, and its first cut.
    cost, cuts, then = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - min_run, -1, -1):
        ends = np.append(np.arange(i + min_run, n - min_run + 1), n)
        runs = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        rest = np.append(cost[ends[:-1]] + cut, 0)
        number = np.append(cuts[ends[:-1]] + 1, 0)
        total = runs + rest
        best = np.flatnonzero(total <= total.min() + tie)
        k = best[np.lexsort((ends[best], number[best]))[0]]
        cost[i], cuts[i], then[i] = total[k], number[k], ends[k]
    found, i = [], then[0]
    while i < n:
        found.append(int(i))
        i = then[i]
    return found


def spend_shifts(ledger: DataFrame, min_run: int = 7, price: float = 3.0) -> DataFrame:
    """unit, day, mean_before, mean_after: one row per unit and lasting change."""
    daily = ledger.groupBy("unit", "day").agg(F.sum("amount").cast("double").alias("total"))

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        y = table["total"].to_numpy()
        starts = np.array(level_shifts(y, min_run, price), np.int64)
        means = [float(run.mean()) for run in np.split(y, starts)]
        return pa.table({"unit": table["unit"].take(starts), "day": table["day"].take(starts),
                         "mean_before": pa.array(means[:-1], pa.float64()), "mean_after": pa.array(means[1:], pa.float64())})

    return daily.groupBy("unit").applyInArrow(find, "unit string, day date, mean_before double, mean_after double")
