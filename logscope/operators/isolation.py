"""An isolation forest: unusual requests are those that few random splits separate from all others."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.operators.clustering import FEATURES
from logscope.workers import ship_with_tasks

TREES = 100
# Records that each tree is grown from, and so the most that the forest is trained on.
SAMPLE = 1024
NODES = "tree int, node int, feature int, split double, below int, above int, length double"


def usual_length(n: int) -> float:
    """Splits that separate one of ``n`` values on average."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_tree(values: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """The nodes of one tree: a random feature split at a random value within its range, again and again."""
    nodes: list[tuple] = [()]
    waiting, deepest = [(0, values, 0)], math.ceil(math.log2(max(len(values), 2)))
    while waiting:
        node, held, depth = waiting.pop()
        low, high = held.min(axis=0), held.max(axis=0)
        spread = np.flatnonzero(high > low)
        if depth == deepest or not len(spread):
            nodes[node] = (-1, 0.0, node, node, depth + usual_length(len(held)))
            continue
        feature = int(rng.choice(spread))
        split = float(rng.uniform(low[feature], high[feature]))
        under = held[:, feature] <= split
        nodes[node] = (feature, split, len(nodes), len(nodes) + 1, 0.0)
        waiting += [(len(nodes), held[under], depth + 1), (len(nodes) + 1, held[~under], depth + 1)]
        nodes += [(), ()]
    return nodes


def grow_forest(records: DataFrame, seed: int = 1) -> DataFrame:
    """The nodes of all trees, grown from a sample of ``records`` that a hash of the record id picks."""
    picked = (records.select("record_id", *FEATURES).orderBy(F.xxhash64("record_id"), "record_id")
              .limit(TREES * SAMPLE).toPandas()[list(FEATURES)].to_numpy(float))
    rng = np.random.default_rng(seed)
    rows = []
    for tree in range(TREES if len(picked) else 0):
        part = picked[rng.choice(len(picked), min(SAMPLE, len(picked)), replace=False)]
        rows += [(tree, i, *n) for i, n in enumerate(grow_tree(part, rng))]
    return records.sparkSession.createDataFrame(pd.DataFrame(rows, columns=[c.split()[0] for c in NODES.split(", ")]), NODES)


def isolation_score(forest: DataFrame) -> Column:
    """How easily a record is isolated, from 0 to 1, by a forest of at most TREES trees."""
    nodes = forest.orderBy("tree", "node").limit(2 * TREES * SAMPLE).toPandas()
    first = np.flatnonzero(nodes["node"].to_numpy() == 0)
    starts = first[nodes["tree"].rank(method="dense").astype(int).to_numpy() - 1] if len(nodes) else first
    feature, split, length = (nodes[c].to_numpy() for c in ("feature", "split", "length"))
    below, above = nodes["below"].to_numpy() + starts, nodes["above"].to_numpy() + starts
    steps, usual = math.ceil(math.log2(SAMPLE)), usual_length(SAMPLE)

    def score(*columns: pd.Series) -> pd.Series:
        values = np.column_stack([c.to_numpy(float) for c in columns])
        rows, total = np.arange(len(values)), np.zeros(len(values))
        for root in first:
            at = np.full(len(values), root)
            for _ in range(steps):
                at = np.where(values[rows, feature[at]] <= split[at], below[at], above[at])
            total += length[at]
        return pd.Series(np.round(2.0 ** (-total / len(first) / usual), 6))

    ship_with_tasks()
    return F.pandas_udf(score, "double")(*FEATURES)


def most_isolated(scored: DataFrame, share: float = 0.02) -> DataFrame:
    """Adds ``anomaly``: at most ``share`` of all records have a score at least as high.

    Scores have six digits, so there are at most a million different ones to put in order.
    """
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("score", ascending=False)
    few = counts["score"][counts["n"].cumsum() <= share * counts["n"].sum()]
    return scored.withColumn("anomaly", F.col("score") >= F.lit(float(few.min()) if len(few) else 2.0))
