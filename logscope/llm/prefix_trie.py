"""The tree of beginnings that conversations share.

Conversations that start alike can be stored, tokenized or read by a model once up to the turn
where they part.  Many conversations are branches: another conversation's first turns with turns
of their own behind them.  Their texts are never put together.  Every turn is a number, and the
numbers of turns 1..n weighted with powers of a base add up to the fingerprint of that beginning.
Fingerprints form a monoid: that of a branch is the fingerprint of its head plus the shifted one
of its suffix, and a suffix's is the difference of two beginnings.

Beginnings with one fingerprint become a node after a check that the stored turns they refer to
are equal, and that their parents are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.llm.text import word_count
from logscope.session import materialize

# A fingerprint has four parts, each modulo a prime below 2**31 and with a base of its own.  Two
# parts share a long.
PRIMES = np.array([2147483647, 2147483629, 2147483587, 2147483579])
BASES = (1103515245, 715827883, 1812433253, 69069691)
PARTS = range(len(PRIMES))
MASK = (1 << 31) - 1
PRINT = T.StructType().add("a", T.LongType()).add("b", T.LongType())


def _nothing() -> Column:
    """The fingerprint of no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _powers(exponents: pd.Series) -> np.ndarray:
    """Each base to the given powers, which may be negative: one row per exponent."""
    distinct, place = np.unique(exponents.to_numpy(np.int64), return_inverse=True)
    return np.array([[pow(b, int(e), int(p)) for b, p in zip(BASES, PRIMES)] for e in distinct],
                    np.int64).reshape(-1, len(PRIMES))[place]


def _unpacked(prints: pd.DataFrame) -> np.ndarray:
    a, b = prints["a"].to_numpy(np.int64), prints["b"].to_numpy(np.int64)
    return np.stack([a >> 31, a & MASK, b >> 31, b & MASK], axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _weighted(numbers: pd.Series, position: pd.Series) -> pd.Series:
    """A turn's four numbers, weighted for its position."""
    parts = np.stack(numbers.to_numpy()) if len(numbers) else np.zeros((0, len(PRIMES)), np.int64)
    return pd.Series(list(parts * _powers(position) % PRIMES))


@F.pandas_udf(PRINT)
def _spliced(head: pd.DataFrame, whole: pd.DataFrame, cut: pd.DataFrame, shift: pd.Series) -> pd.DataFrame:
    """The fingerprint of ``head`` followed by what ``whole`` holds behind ``cut``, moved by ``shift`` turns."""
    h = (_unpacked(head) + (_unpacked(whole) - _unpacked(cut)) % PRIMES * _powers(shift)) % PRIMES
    return pd.DataFrame({"a": h[:, 0] << 31 | h[:, 1], "b": h[:, 2] << 31 | h[:, 3]})


def _packed(parts: list[Column]) -> Column:
    return F.struct((F.shiftleft(parts[0], 31) + parts[1]).alias("a"), (F.shiftleft(parts[2], 31) + parts[3]).alias("b"))


def _beginnings(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every own beginning of every conversation: its last turn's position, reference and fingerprint.

    Turns are sorted in ranges, which may cut a long conversation into blocks.  Sums are made
    within blocks, and the few conversations that span several get the sums of earlier blocks added.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.sha2(F.concat_ws(":", F.length(said[0]), *said).cast("binary"), 256)

    def number(first: int, digits: int) -> Column:
        return F.conv(F.substring("digest", first, digits), 16, 10).cast("long")
    numbers = F.array(*[number(1 + 8 * j, 8) % int(PRIMES[j] - 1) + 1 for j in PARTS])
    keys = ["conv_id", "turn", "role", "check_a", "check_b"]
    rows = (turns.filter(F.col(conv_id).isNotNull())
            .select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), said[0].alias("role"),
                    digest.alias("digest"), word_count(F.col(text)).alias("words"))
            .select("conv_id", "turn", "role", "words", numbers.alias("numbers"),
                    number(33, 15).alias("check_a"), number(48, 15).alias("check_b"))
            .withColumn("row", F.monotonically_increasing_id()))
    rows = materialize(rows.repartitionByRange(*keys, "row").withColumn("block", F.spark_partition_id()).drop("row"), "turns")

    block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "check_a", "check_b")
    rows = rows.withColumn("n", F.row_number().over(block).cast("long"))
    rows = rows.select("conv_id", "block", "n", "words", "check_a", "check_b", _weighted("numbers", F.col("n") - 1).alias("w"))
    local = Window.partitionBy("conv_id", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(F.col("w")[j]).over(local) for j in PARTS]
    rows = rows.select("*", F.array(*sums).alias("s")).select(
        "conv_id", "block", "n", "words", "check_a", "check_b",
        _packed([F.col("s")[j] % int(PRIMES[j]) for j in PARTS]).alias("print"),
        _packed([(F.col("s")[j] - F.col("w")[j]) % int(PRIMES[j]) for j in PARTS]).alias("before"))
    rows = materialize(rows, "beginnings")

    # Only the first and the last conversation of a block can span several, so these are few.
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spanning = (rows.groupBy("conv_id", "block").agg(F.max("n").alias("turns"), F.max_by("print", "n").alias("total"))
                .withColumn("blocks", F.count(F.lit(1)).over(whole)).filter("blocks > 1")
                .withColumn("offset", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))
                .withColumn("moved", _spliced(_nothing(), "total", _nothing(), "offset")))
    part = [F.shiftright("moved.a", 31), F.col("moved.a").bitwiseAND(MASK), F.shiftright("moved.b", 31), F.col("moved.b").bitwiseAND(MASK)]
    spanning = spanning.select("conv_id", "block", "offset", _packed(
        [F.coalesce(F.sum(part[j]).over(earlier), F.lit(0)) % int(PRIMES[j]) for j in PARTS]).alias("head"))
    rows = rows.join(F.broadcast(spanning), ["conv_id", "block"], "left").withColumns(
        {"offset": F.coalesce("offset", F.lit(0)), "head": F.coalesce("head", _nothing())})
    return rows.select("conv_id", (F.col("n") + F.col("offset")).alias("n"), "words", "check_a", "check_b",
                       _spliced("head", "print", _nothing(), "offset").alias("print"),
                       _spliced("head", "before", _nothing(), "offset").alias("before"))


def _rebuilt(own: DataFrame, branches: DataFrame | None) -> DataFrame:
    """Every beginning of every rebuilt conversation; ``last`` marks the whole conversation."""
    lengths = own.groupBy("conv_id").agg(F.max("n").alias("length"))
    if branches is None:
        plan = lengths.withColumns({"base_id": F.lit(None).cast("long"), "shared": F.lit(0).cast("long")})
    else:
        plan = lengths.join(branches.select("conv_id", F.col("base_id").cast("long").alias("base_id"),
                                            F.greatest(F.coalesce("shared", F.lit(0)), F.lit(0)).cast("long").alias("shared")),
                            "conv_id", "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
    base = lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length"))
    prints = own.select("conv_id", "n", "print")
    plan = plan.join(base, "base_id", "left").withColumns({
        "head": F.least("shared", F.coalesce("base_length", F.lit(0))), "cut": F.least("shared", "length")})
    plan = (plan.join(prints.toDF("base_id", "head", "head_print"), ["base_id", "head"], "left")
            .join(prints.toDF("conv_id", "cut", "cut_print"), ["conv_id", "cut"], "left")
            .select("conv_id", "base_id", "shared", "head", F.coalesce("head_print", _nothing()).alias("head_print"),
                    F.coalesce("cut_print", _nothing()).alias("cut_print"),
                    (F.col("head") + F.col("length") - F.col("cut")).alias("total")))
    plan = materialize(plan, "branches")
    turn = ["words", "check_a", "check_b"]
    shift = F.col("head") - F.col("shared")
    suffix = own.join(plan, "conv_id").filter("n > shared").select(
        "conv_id", (F.col("n") + shift).alias("depth"), "total", *turn,
        _spliced("head_print", "print", "cut_print", shift).alias("print"),
        _spliced("head_print", "before", "cut_print", shift).alias("before"))
    head = (plan.filter("head > 0").select("conv_id", "base_id", "head", "total")
            .join(own.withColumnRenamed("conv_id", "base_id"), "base_id").filter("n <= head")
            .select("conv_id", F.col("n").alias("depth"), "total", *turn, "print", "before"))
    none = F.lit(0).cast("long")
    root = plan.select("conv_id", none.alias("depth"), "total", *[none.alias(c) for c in turn],
                       _nothing().alias("print"), _nothing().alias("before"))
    return suffix.unionByName(head).unionByName(root).select(
        "conv_id", "depth", (F.col("depth") == F.col("total")).alias("last"), *turn,
        F.col("print.a").alias("a"), F.col("print.b").alias("b"), F.col("before.a").alias("up_a"), F.col("before.b").alias("up_b"))


def _nodes(members: DataFrame) -> DataFrame:
    """Beginnings with one fingerprint as one node, after checking that they are equal."""
    same = ["check_a", "check_b", "up_a", "up_b"]
    nodes = members.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"{c}_max") for c in same])
    differ = F.lit(False)
    for c in same:
        differ = differ | (F.col(c) != F.col(f"{c}_max"))
    clash = F.raise_error(F.lit("different turns share a fingerprint")).cast("long")
    return nodes.withColumn("n_convs", F.when(differ, clash).otherwise(F.col("n_convs")))


def _subtree_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` summed over each node's subtree.

    In turn k a node knows the sums of the nodes less than 2**k below it, and its ancestor 2**k
    above; it hands its sums to that ancestor.  So the turns grow with the logarithm of the depth.
    """
    step = 1
    while step <= deepest:
        given = (nodes.filter("up is not null").groupBy(F.col("up").alias("conv_id"), (F.col("depth") - step).alias("depth"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")))
        above = nodes.filter("up is not null").select(
            F.col("conv_id").alias("up"), (F.col("depth") + step).alias("depth"), F.col("up").alias("next_up"))
        nodes = materialize(nodes.join(given, ["conv_id", "depth"], "left").join(above, ["up", "depth"], "left").select(
            "conv_id", "depth", F.col("next_up").alias("up"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens")), "subtrees")
        step *= 2
    return nodes.select("conv_id", "depth", "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node where each conversation ends.

    ``branches`` (``conv_id, base_id, shared``) names conversations whose first ``shared`` turns
    are replaced by the first ``shared`` own turns of ``base_id``: all of them if it has fewer, none
    if it is missing.  A conversation has one row there at most.

    A node is a distinct sequence of first turns (role and text); the root has none.  It is named by
    ``conv_id``, its smallest member, and ``depth``.  Columns: ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of its subtree) and
    ``saved_tokens`` (words that its subtree needs not repeat: each node's last text, once for every
    member but one).  The second table has ``conv_id, depth`` of a node and ``member`` for every
    conversation that ends there.

    Turns are ordered by ``turn``, nulls first, ties by role and a digest of the text.  Null roles
    and texts are empty, repeated rows are turns of their own, rows without ``conv_id`` are left out.
    No conversations give no nodes.  Other columns are not read.
    """
    own = materialize(_beginnings(turns, conv_id, turn, role, text), "prints")
    members = materialize(_rebuilt(own, branches), "members")
    found = materialize(_nodes(members), "nodes")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = found.join(parents, ["depth", "up_a", "up_b"], "left")
    children = (nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = materialize(nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "words"), "tree")
    sums = _subtree_sums(nodes.select(
        "conv_id", "depth", F.col("parent_conv_id").alias("up"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), nodes.agg(F.max("depth")).first()[0] or 0)
    ends = (members.filter("last").select("depth", "a", "b", F.col("conv_id").alias("member"))
            .join(found.select("depth", "a", "b", "conv_id"), ["depth", "a", "b"]).select("conv_id", "depth", "member"))
    return nodes.drop("words").join(sums, ["conv_id", "depth"]), ends
