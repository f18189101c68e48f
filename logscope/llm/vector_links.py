"""Near copies among embedding vectors, by learned binary codes.

Iterative quantisation learns rotations after which the signs of a vector's components are
balanced bits that keep close vectors close.  Parts of these codes are the keys of several
hash tables; vectors that share a key in any table are compared by their original components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.groups import local_components, paired_blocks, runs
from logscope.session import materialize

# Vectors from which rotations are learned (a hash order picks them).
FIT_ROWS = 10_000
# Vectors expected to share a key by chance.
CHANCE = 16


def learn_rotation(sample: np.ndarray, bits: int, seed: int, steps: int = 30) -> np.ndarray:
    """A projection to ``bits`` components whose signs lose least: principal directions, turned
    so that the sample lies close to the corners of a cube."""
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    axes = axes[:bits].T
    flat = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((flat.shape[1],) * 2))
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    return axes @ turn


def table_plan(rows: int, cosine: float, missed: float = 0.01) -> tuple[int, int]:
    """Bits per key and number of tables.

    Keys grow with the logarithm of the rows, so that chance meetings stay few.  A bit of two
    vectors at the threshold agrees with probability 1 - angle / pi, from which follows how
    many tables miss such a pair with probability ``missed`` at most.
    """
    bits = max(4, min(32, math.ceil(math.log2(max(rows, 1) / CHANCE + 1))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """One row per vector: its links and the group that they connect it with.

    Vectors are linked when their cosine, in double precision, is at least ``cosine``.  Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    connected, its own included) and ``kept`` (the row has that id).  Vectors that are null,
    empty, zero or hold null or non-finite components are linked with nothing, as are vectors
    of different lengths with each other.  Equal vectors are compared once and count as often
    as they occur.  Repeated rows count each; other columns are not read; no rows give none.
    A link at the threshold is missed with a probability of 1%, closer ones more rarely.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    plain = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    good = rows.filter(usable)
    distinct = materialize(good.groupBy("v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not n:
        return plain.withColumn("kept", F.lit(True))

    def unit(v: list) -> np.ndarray:
        out = np.zeros((len(v), width))
        for i, x in enumerate(v):
            out[i, :len(x)] = x
        out /= np.abs(out).max(axis=1, keepdims=True)
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    sample = unit([r.v for r in distinct.orderBy(F.xxhash64("node"), "node").limit(FIT_ROWS).select("v").collect()])
    bits, tables = table_plan(n, cosine)
    per_code = max(1, min(width, len(sample)) // bits)
    used = min(per_code * bits, width, len(sample))
    turns = [learn_rotation(sample, used, seed) for seed in range(math.ceil(tables / per_code))]
    powers = 1 << np.arange(bits, dtype=np.int64)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = unit(frame["v"].tolist())
            signs = np.hstack([np.pad(x @ t > 0, ((0, 0), (0, per_code * bits - used))) for t in turns])
            keys = signs.reshape(len(x), -1, bits)[:, :tables] @ powers
            yield pd.DataFrame({"node": frame["node"], "copies": frame["copies"], "dims": frame["v"].map(len),
                                "keys": list(keys), "v": frame["v"]})

    kind = distinct.schema["v"].dataType.simpleString()
    coded = materialize(distinct.mapInPandas(encode, f"node long, copies long, dims int, keys array<long>, v {kind}"), "codes")
    keyed = coded.select("node", "copies", "dims", "keys", "v", F.posexplode("keys").alias("part", "key"))
    sizes = keyed.groupBy("part", "key", "dims").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    unit_keys = ["part", "key", "dims", "unit_a", "unit_b"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of each unit of work.  A pair counts in the first table whose key it shares."""
        for run in runs(frames, unit_keys):
            x, node, copies, block = unit(run["v"].tolist()), run["node"], run["copies"], run["block"]
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            first = local_components(near)
            if run["unit_a"][0] != run["unit_b"][0]:
                near &= block[:, None] != block[None, :]
            a, b = np.nonzero(np.triu(near))
            if len(a):
                keys = np.stack(run["keys"].tolist())[:, :run["part"][0]]
                new = np.ones(len(a), bool)
                for k in keys.T:
                    new &= k[a] != k[b]
                a, b = a[new], b[new]
            links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            told = (links > 0) | (first != np.arange(len(node)))
            if told.any():
                yield pd.DataFrame({"a": node[told], "b": node[first[told]], "links": links[told].astype(np.int64)})

    found = materialize(paired_blocks(keyed, sizes, ["part", "key", "dims"], "node")
                        .mapInPandas(compare, "a long, b long, links long"), "found")
    groups = connected_components(found.filter("a != b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    told = materialize(distinct.join(links, F.col("node") == F.col("a"), "left").drop("a").join(groups, "node", "left")
                       .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "node").alias("component_id")), "groups")
    return (good.join(told, "v").select("vec_id", "n_links", "component_id").unionByName(plain)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
