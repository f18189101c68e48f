"""Finding the points at which a series moves to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from logscope.workers import ship_with_tasks


def find_cuts(values: np.ndarray, shortest: int = 7, penalty: float = 3.0) -> tuple[int, ...]:
    """Where new stretches of a series begin.

    The cuts give the smallest sum of squared deviations from each stretch's mean, plus
    ``penalty * ln(n) * v`` for every cut, ``v`` being half the mean squared difference between
    neighbours.  Of equal sums, the one with fewer and then earlier cuts is taken.
    """
    n = len(values)
    if n < 2 * shortest:
        return ()
    noise = float(np.mean(np.diff(values) ** 2)) / 2
    if noise == 0:
        return ()
    per_cut = penalty * math.log(n) * noise
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    equal = 1e-9 * (squares[-1] + per_cut)
    best, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    for end in range(shortest, n + 1):
        starts = np.concatenate([[0], np.arange(shortest, end - shortest + 1)])
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = inside + np.where(starts > 0, best[starts] + per_cut, 0.0)
        ties = starts[total <= total.min() + equal]
        cuts[end] = min((cuts[s] + ((int(s),) if s else ()) for s in ties), key=lambda c: (len(c), c))
        best[end] = total.min()
    return cuts[n]


def level_shifts(series: DataFrame, shortest: int = 7) -> DataFrame:
    """One row per cut in the series of each ``server`` and ``metric``, with the means on either side.

    ``series`` holds one ``value`` per ``day``, so a group is as long as the time covered.
    """
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        values = frame["value"].to_numpy(float)
        cuts = find_cuts(values, shortest)
        means = [values[a:b].mean() for a, b in zip((0, *cuts), (*cuts, len(values)))]
        return pd.DataFrame({"server": frame["server"].iloc[0], "metric": frame["metric"].iloc[0],
                             "day": frame["day"].iloc[list(cuts)], "before": means[:-1], "after": means[1:]})

    ship_with_tasks()
    return series.groupBy("server", "metric").applyInPandas(
        search, "server string, metric string, day date, before double, after double")
