"""Mixing document sources to target shares of words.

Documents may belong to several sources.  They are aggregated by the set of sources they
belong to (their pattern); a minimum-cost flow routes each pattern's words to the sources'
targets, where a first use of a document is free and every repetition costs more than the
one before; and documents are then selected within each pattern in a seeded random order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import word_count
from logscope.session import materialize

BUCKET_BITS = 12


def water_fill(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what exceeds
    that is shared again by weight among the others until none is above."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
            left -= out[i]
        open_ -= full or open_
    return out


def route(sizes: list[float], members: list[list[int]], targets: list[float], repeats: int) -> list[float]:
    """Words to take from each pattern, so that the sources' targets are met at least cost.

    Pattern ``p`` can serve the sources ``members[p]`` with up to ``repeats`` times its size.
    Capacity is opened one repetition at a time, the cheapest first.  An augmenting path never
    takes back words from a pattern, only reroutes them, so each level's maximum flow extends
    the cheapest flow of the levels before.
    """
    taken, spare, need = [0.0] * len(sizes), [0.0] * len(sizes), list(targets)
    flow: list[dict[int, float]] = [{} for _ in targets]
    tiny = 1e-9 * max(1.0, sum(targets))
    for _ in range(repeats):
        spare = [a + b for a, b in zip(spare, sizes)]
        while True:
            came: dict[tuple[str, int], tuple[str, int] | None] = {("p", p): None for p, x in enumerate(spare) if x > tiny}
            queue, end = deque(came), None
            while queue and end is None:
                kind, i = at = queue.popleft()
                if kind == "s" and need[i] > tiny:
                    end = at
                    break
                ahead = [("s", s) for s in members[i]] if kind == "p" else [("p", p) for p, x in flow[i].items() if x > tiny]
                for n in ahead:
                    if n not in came:
                        came[n] = at
                        queue.append(n)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            back = [flow[a[1]][b[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
            amount = min([spare[path[0][1]], need[end[1]], *back])
            for a, b in zip(path, path[1:]):
                s, p, sign = (b[1], a[1], 1) if a[0] == "p" else (a[1], b[1], -1)
                flow[s][p] = flow[s].get(p, 0.0) + sign * amount
            spare[path[0][1]] -= amount
            taken[path[0][1]] += amount
            need[end[1]] -= amount
    return taken


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str | Column = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                seed: int = 0, max_patterns: int = 10_000) -> DataFrame:
    """How often each document is used in a mix of its sources.

    ``source`` is a column with one source or an array of them.  Sources are ordered by code
    point (null last) and weigh ``weights``, repeated as needed; the mix holds ``share`` times
    all words, and no source more than ``repeats`` times its own.  Returns ``doc_id``, ``size``
    (words), ``sources``, ``source_sizes`` and ``targets`` (arrays in the order of ``sources``),
    ``copies`` (0 to ``repeats``) and ``taken`` (copies times size).  Documents are taken whole,
    in an order fixed by ``seed`` and their ids, so reruns agree and a source's words differ
    from its target by less than a document.  A null text has size 0; rows that repeat an id are
    taken alike; no rows give an empty result.  Other columns are not read.  The flow is
    solved over one row per pattern; more than ``max_patterns`` of them is an error.
    """
    own = F.col(source) if isinstance(source, str) else source
    if isinstance(docs.select(own).schema[0].dataType.typeName(), str) and docs.select(own).schema[0].dataType.typeName() != "array":
        own = F.array(own)
    order = F.xxhash64(F.lit(seed), F.col(doc_id).cast("long"))
    rows = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), word_count(F.col(text)).alias("size"),
                                   F.array_sort(F.array_distinct(own)).alias("sources"), order.alias("u"))
                       .withColumn("bucket", F.shiftrightunsigned("u", 64 - BUCKET_BITS)), "sizes")
    found = rows.groupBy("sources").agg(F.sum("size").alias("size")).limit(max_patterns + 1).collect()
    if len(found) > max_patterns:
        raise ValueError(f"documents form more than {max_patterns} different sets of sources")
    spark = docs.sparkSession
    names = sorted({s for r in found for s in r.sources or []}, key=lambda s: (s is None, s or ""))
    index = {s: i for i, s in enumerate(names)}
    members = [[index[s] for s in r.sources or []] for r in found]
    sizes = [float(r["size"]) for r in found]
    totals = [sum(x for x, m in zip(sizes, members) if i in m) for i in range(len(names))]
    targets = water_fill(totals, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), repeats)
    taken = route(sizes, members, targets, repeats)
    base = [min(repeats, int(t / x + 1e-9)) if x else 0 for t, x in zip(taken, sizes)]
    plan = spark.createDataFrame(
        [(p, r.sources, [int(totals[i]) for i in members[p]], [targets[i] for i in members[p]],
          base[p], max(0.0, taken[p] - base[p] * sizes[p])) for p, r in enumerate(found)],
        f"pattern int, sources {rows.schema['sources'].dataType.simpleString()}, source_sizes array<bigint>, "
        "targets array<double>, base int, rest double")
    # One row per pattern in every table that is broadcast below.
    rows = (rows.join(F.broadcast(plan), rows["sources"].eqNullSafe(plan["sources"]))
            .select("doc_id", "size", rows["sources"], "u", "bucket", "pattern", "source_sizes", "targets", "base", "rest"))

    # Whole buckets of the random order are taken up to the one in which the rest runs out ...
    so_far = "sum(words) over (partition by pattern order by bucket)"
    cuts = (rows.groupBy("pattern", "rest", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.expr(so_far)).filter("upto > rest").groupBy("pattern")
            .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
            .select("pattern", "cut.*").withColumnRenamed("bucket", "cut"))
    # ... and of that bucket the first documents that fit.
    last = (rows.join(F.broadcast(cuts), "pattern").filter("bucket = cut")
            .withColumn("upto", F.expr("before + sum(size) over (partition by pattern order by u, doc_id)"))
            .groupBy("pattern", "rest", "cut", "before")
            .agg(F.max(F.when(F.expr("upto <= rest"), F.struct("u", "doc_id"))).alias("last"),
                 F.max(F.when(F.expr("upto <= rest"), F.col("upto"))).alias("got"))
            .select("pattern", "cut", "last", (F.col("rest") - F.coalesce("got", "before")).alias("gap")))
    within = F.expr("bucket < cut or (bucket = cut and last is not null and struct(u, doc_id) <= last)")
    picked = rows.join(F.broadcast(materialize(last, "cuts")), "pattern", "left").withColumn("extra", F.coalesce(within, F.lit(False)))
    # The gap that is left is closed by the unused document whose size is nearest to it.
    closing = (picked.filter("not extra and size > 0 and abs(size - gap) < gap").groupBy("pattern")
               .agg(F.min(F.expr("struct(abs(size - gap) as miss, u, doc_id)")).alias("closing"))
               .select("pattern", "closing.u", "closing.doc_id").toDF("pattern", "close_u", "close_id"))
    closes = F.col("u").eqNullSafe(F.col("close_u")) & F.col("doc_id").eqNullSafe(F.col("close_id"))
    copies = F.col("base") + (F.col("extra") | (F.col("close_u").isNotNull() & closes)).cast("int")
    return (picked.join(F.broadcast(closing), "pattern", "left").withColumn("copies", copies)
            .select("doc_id", "size", "sources", "source_sizes", "targets", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_by_mix(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every document as often as the mix uses it, all columns unchanged."""
    uses = (mix_sources(docs, doc_id, **options).filter("copies > 0")
            .groupBy(F.coalesce("doc_id", F.lit(-1 << 63)).alias("__id")).agg(F.max("copies").alias("__copies")))
    return (docs.withColumn("__id", F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63))).join(uses, "__id")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).drop("__id", "__copies", "__copy"))
