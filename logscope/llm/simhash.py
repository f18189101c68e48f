"""Near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority over the hashes of the text's word
shingles.  Fingerprints that differ in few bits agree on most of a fixed set of blocks
(pigeonhole principle), so candidates share a key of whole blocks and every link within
the distance is found; the distance of candidates is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.groups import local_components, paired_blocks, runs
from logscope.session import materialize

SEED = 42
# Shingles hashed at a time, which bounds memory for very long texts.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's fingerprint: bit i is 1 if it is set in over half the shingles' hashes.

    Words are runs free of ASCII white space, in lower case (A-Z only).  A text with fewer
    words than a shingle has one shingle, the whole sequence; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        part = words[at:at + SLICE + shingle - 1]
        rows = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in map(b" ".join, rows)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a signed long, for every document."""
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = np.array([fingerprint(t, shingle) for t in frame["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fp": fps})
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(compute, "doc_id long, fp long")


def block_masks(distance: int, extra: int = 2) -> list[int]:
    """Masks of which fingerprints within ``distance`` bits share at least one.

    The 64 bits are cut into ``distance + extra`` blocks; as at most ``distance`` of them
    can differ, ``extra`` whole blocks agree.  Each mask selects that many blocks.
    """
    edges = np.linspace(0, 64, distance + extra + 1).astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, extra)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links_within(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``nodes`` holds distinct ``fp`` and their ``node`` numbers.  In each group of candidates
    a connected set is returned as a star around one member instead of all its pairs, so the
    output grows with the number of members; connectivity is the same.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(distance)])
    keyed = (nodes.select("node", "fp", F.posexplode(masks).alias("part", "mask"))
             .select("node", "fp", "part", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))
    sizes = keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    unit = ["part", "key", "unit_a", "unit_b"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a: list[np.ndarray] = []
        b: list[np.ndarray] = []
        for run in runs(frames, unit):
            fp, node = run["fp"], run["node"]
            near = np.bitwise_count((fp[:, None] ^ fp[None, :]).view(np.uint64)) <= distance
            first = local_components(near)
            other = first != np.arange(len(fp))
            a.append(node[other])
            b.append(node[first[other]])
        if a:
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return paired_blocks(keyed, sizes, ["part", "key"], "fp").mapInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: its fingerprint and its group of near copies.

    Documents are linked when their fingerprints differ in at most ``distance`` bits.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id connected by links, the document's own included.  Null, empty and blank
    texts have fingerprint 0 and are linked like others; repeated rows and equal texts share
    a fingerprint; documents without an id take part with their fingerprint and get the
    group's id.  Other columns are not read; an empty table gives an empty result.
    """
    fps = materialize(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    nodes = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected_components(links_within(nodes.filter("node is not null"), distance))
    named = materialize(nodes.join(groups, "node", "left")
                        .select("fp", F.coalesce("component", "node").alias("component_id")), "groups")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return fps.join(named, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    kept = (near_copies(docs, doc_id, text, shingle, distance)
            .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("__id")).distinct())
    rows = docs.withColumn("__id", F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63)))
    return rows.join(kept, "__id", "left_semi").drop("__id")
