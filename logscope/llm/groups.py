"""Comparing the members of keyed groups block by block.

A group that shares a key is never gathered whole.  A large one is cut into blocks,
and every pair of blocks becomes a unit of work of bounded size, so all pairs of the
group are compared, on many tasks, and only what the comparison finds is returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of one block; a unit of work holds two blocks at most.
BLOCK = 1024


def paired_blocks(members: DataFrame, sizes: DataFrame, keys: list[str], item: str) -> DataFrame:
    """``members`` dealt to units of work, sorted by unit within partitions.

    ``sizes`` holds the keys and the ``members`` count of each group with two or more
    members; single members are left out, as they have nothing to be compared with.  Adds
    ``unit_a <= unit_b``, the pair of blocks compared, and ``block``, the member's own.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (members.join(sizes, keys)
             .withColumn("block", F.when(blocks == 1, F.lit(0)).otherwise(F.pmod(F.xxhash64(item), blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"unit_a": F.least("block", "other"), "unit_b": F.greatest("block", "other")})
             .drop("other", "members"))
    unit = [*keys, "unit_a", "unit_b"]
    return dealt.repartition(*unit).sortWithinPartitions(*unit)


def runs(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The runs of equal keys in sorted frames, as arrays by column; a run may span frames."""
    held: dict[str, np.ndarray] | None = None
    for frame in frames:
        part = {c: frame[c].to_numpy() for c in frame.columns}
        if held is not None:
            part = {c: np.concatenate([held[c], part[c]]) for c in part}
        n = len(part[keys[0]])
        if not n:
            continue
        change = np.zeros(n - 1, bool)
        for k in keys:
            change |= part[k][1:] != part[k][:-1]
        starts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            yield {c: v[a:b] for c, v in part.items()}
        held = {c: v[starts[-1]:] for c, v in part.items()}
    if held is not None:
        yield held


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member that each member is connected with."""
    n = len(linked)
    first = np.full(n, -1)
    for i in range(n):
        if first[i] >= 0:
            continue
        first[i] = i
        reached = linked[i] & (first < 0)
        while reached.any():
            first[reached] = i
            reached = linked[reached].any(axis=0) & (first < 0)
    return first
