"""Packing documents into token sequences with a controlled mixture of sources.

Documents are dealt at random to lanes, one per task.  In a lane every source has a queue
and an account: each sequence credits the sources with their target share of its tokens, and
the source that is owed most is served next (deficit round-robin).  What a source is owed at
the end of a sequence carries over to the next one, and at the end of a lane to the closing
pass, which packs the lanes' last incomplete sequences together.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.tokens import word_tokenizer
from logscope.session import materialize

END = (1).to_bytes(4, "little")
# Tokens waiting in a lane's queues before sequences are filled, so that sources can be chosen.
WAITING = 1 << 19
# Rows of a batch whose texts are tokenised together.
TEXTS = 1000
# Lanes whose ends are packed by one task of the closing pass.
LANES = 256
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
LANE = f"{PIECE}, source string, lane int, place int, ids binary, owed double"


class Packer:
    """Queues of one lane and the sequences that they fill."""

    def __init__(self, shares: dict[str | None, float], length: int, first_id: int):
        self.shares, self.length, self.next_id = shares, length, first_id
        self.owed: dict[str | None, float] = defaultdict(float)
        self.queues: dict[str | None, deque] = defaultdict(deque)
        self.open: tuple | None = None  # source and the rest of a document that was cut
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, source: str | None, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        self.queues[source].append((doc_id, start, ids, doc_tokens))
        self.waiting += len(ids) // 4

    def next_piece(self) -> tuple:
        """A cut document goes on; else the source that is owed most is served."""
        if self.open:
            piece, self.open = self.open, None
            return piece
        source = max(self.queues, key=lambda s: (self.owed[s], s is None, s or ""))
        piece = self.queues[source].popleft()
        if not self.queues[source]:
            del self.queues[source]
        return (source, *piece)

    def fill(self, length: int) -> None:
        """Fill one sequence of ``length`` waiting tokens."""
        for source, share in self.shares.items():
            self.owed[source] += share * length
        offset = 0
        while offset < length:
            source, doc_id, start, ids, doc_tokens = self.next_piece()
            take = min(len(ids) // 4, length - offset)
            if 4 * take < len(ids):
                self.open = (source, doc_id, start + take, ids[4 * take:], doc_tokens)
                ids = ids[:4 * take]
            self.rows.append((doc_id, start, take, crc32(ids), doc_tokens, self.next_id, offset))
            self.owed[source] -= take
            offset += take
        self.waiting -= length
        self.next_id += 1

    def fill_all(self, keep: int) -> None:
        while self.waiting >= self.length + keep:
            self.fill(self.length)

    def left(self) -> Iterator[tuple]:
        while self.waiting:
            piece = self.next_piece()
            self.waiting -= len(piece[3]) // 4
            yield piece

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def source_shares(docs: DataFrame, text: str, source: str, max_sources: int) -> dict[str | None, float]:
    """Each source's share of all text, in bytes (and one for each document's end)."""
    size = F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)
    found = docs.groupBy(F.col(source).cast("string").alias("s")).agg(size.alias("n")).limit(max_sources + 1).collect()
    if len(found) > max_sources:
        raise ValueError(f"packing mixes at most {max_sources} sources")
    total = sum(r.n for r in found)
    return {r.s: r.n / total for r in sorted(found, key=lambda r: (r.s is None, r.s or ""))}


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", source: str = "source",
         shares: dict[str | None, float] | None = None, length: int = 2048, max_sources: int = 10_000) -> DataFrame:
    """The pieces of documents that make up token sequences.

    A document's tokens are its text's ids by ``tokenizer`` and then id 1.  Documents are cut
    where a sequence is full; every token lies in exactly one piece.  Sequences hold ``length``
    tokens, but for the last few of the table, whose lengths are smaller powers of two, so that
    none needs padding.  ``shares`` are the sources' target shares of the tokens of every
    sequence (default: their shares of all text; sources that are missing wait till the others
    are owed nothing).  Returns per piece ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Null and empty texts have one token;
    repeated rows are packed each; other columns are not read; no rows give no pieces.
    """
    shares = shares or source_shares(docs, text, source, max_sources)

    def frame_of(rows: list[tuple], schema: str) -> pd.DataFrame:
        names = [c.split()[0] for c in schema.split(", ")]
        return pd.DataFrame([(*r, *[None] * (len(names) - len(r))) for r in rows], columns=names, dtype=object)

    def fill_lane(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, lane = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        packer = Packer(shares, length, lane << 33)
        for frame in frames:
            for at in range(0, len(frame), TEXTS):
                part = frame.iloc[at:at + TEXTS]
                for i, s, ids in zip(part["doc_id"], part["source"], words.ids(part["text"].tolist())):
                    packer.add(s, None if pd.isna(i) else int(i), 0, ids + END, len(ids) // 4 + 1)
                packer.fill_all(WAITING)
                if packer.rows:
                    yield frame_of(packer.take_rows(), LANE)
        packer.fill_all(0)
        rest = [(i, start, len(ids) // 4, None, n, None, None, s, lane, place, ids, packer.owed[s])
                for place, (s, i, start, ids, n) in enumerate(packer.left())]
        if packer.rows or rest:
            yield frame_of(packer.take_rows() + rest, LANE)

    def close(ends: pd.DataFrame) -> pd.DataFrame:
        """Pack the lanes' ends, starting from what they owe; what is left fills powers of two."""
        packer = Packer(shares, length, (1 << 62) + (int(ends["lane"].iloc[0]) // LANES << 33))
        for r in ends.sort_values(["lane", "place"]).itertuples(index=False):
            packer.add(r.source, None if pd.isna(r.doc_id) else int(r.doc_id), r.start, r.ids, r.doc_tokens)
        for r in ends.drop_duplicates(["lane", "source"]).itertuples(index=False):
            packer.owed[r.source] += r.owed
        packer.fill_all(0)
        while packer.waiting:
            packer.fill(1 << packer.waiting.bit_length() - 1)
        return frame_of(packer.take_rows(), PIECE)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.col(source).cast("string").alias("source"))
    # The order depends on the rows alone: a task that is run again fills the same sequences.
    rows = rows.withColumn("order", F.xxhash64("doc_id", "source", "text"))
    lanes = rows.repartition("order").sortWithinPartitions("order").mapInPandas(fill_lane, LANE)
    packed = materialize(lanes, "packed")
    pieces = [c.split()[0] for c in PIECE.split(", ")]
    ends = packed.filter("ids is not null").withColumn("group", F.expr(f"lane div {LANES}"))
    closed = ends.groupBy("group").applyInPandas(close, PIECE)
    return packed.filter("ids is null").select(pieces).unionByName(closed)
