import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logscope.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_trie(rows, branches):
    """Nodes and ends by putting every conversation together."""
    own = defaultdict(list)
    for c, t, r, x in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[c].append((r or "", x or ""))
    full = {}
    for c in own:
        base, shared = branches.get(c, (None, 0))
        full[c] = tuple(own.get(base, [])[:shared] + own[c][shared:])
    members = defaultdict(list)
    for c in sorted(full):
        for d in range(len(full[c]) + 1):
            members[full[c][:d]].append(c)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = {p for p in below if len(p) == len(path) + 1}
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        nodes[convs[0], len(path)] = (members[path[:-1]][0] if path else None, len(convs), len(children), len(leaves), saved)
    ends = sorted((members[p][0], len(p), c) for c, p in full.items())
    return nodes, ends


def conversations(rng, n):
    """Turns invented from few texts, so that many conversations start alike."""
    return [(c, t, rng.choice(["user", None]) if t == 3 else "user", rng.choice(["a b", "c", None, ""]) if t else "same start")
            for c in range(n) for t in range(rng.randrange(1, 9))]


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_trie_equals_conversations_put_together(spark, partitions):
    rng = random.Random(int(partitions))
    rows = conversations(rng, 60) + [(70, t, "user", f"long {t % 2}") for t in range(90)] + [(71, None, None, None), (71, 0, "x", "y")]
    branches = {c: (rng.choice([70, 71, 5, 6, 999, None]), rng.randrange(12)) for c in range(0, 60, 2)} | {71: (70, 80)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("clash"))
        spliced = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, shared long")
        nodes, ends = trie.prefix_trie(table, spliced)
        got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()}
        ended = sorted(map(tuple, ends.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (got, ended) == brute_trie(rows, branches)


def test_turns_without_conversation_and_empty_tables(spark):
    nodes, ends = trie.prefix_trie(spark.createDataFrame([(None, 0, "user", "x")], TURNS))
    assert nodes.collect() == [] and ends.collect() == []


def test_equal_fingerprints_of_different_turns_are_noticed(spark):
    # Members invented to collide.
    rows = [(1, 1, False, 0, 5, 5, 7, 7, 0, 0), (2, 1, True, 0, 5, 6, 7, 7, 0, 0)]
    names = "conv_id long, depth long, last boolean, words long, check_a long, check_b long, a long, b long, up_a long, up_b long"
    with pytest.raises(Exception, match="share a fingerprint"):
        trie._nodes(spark.createDataFrame(rows, names)).collect()
