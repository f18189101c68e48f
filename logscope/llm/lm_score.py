"""Log-probability of whole documents under a model learned from a part of them.

A document is a row of words and an end.  Its score is the probability that a bitwise
context-mixing model gives the bits of its words' codes, one after the other, so the order of
words and repeated phrases count.  The model gathers its codes, counts and mixing weights from
every training document.  A plain score by word frequencies stands beside it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.context_mixing import CONTEXTS, SLOT_BITS, Codebook, Learner, TextModel, make_codebook, mixed_model, stretch
from logscope.session import materialize

# Distinct words after which a part of the documents is closed.
PART_WORDS = 250_000
# Most words that have a code of their own; others are spelled.
CODED_WORDS = 1 << 17
# Rows whose words are counted before that is checked.
PART_ROWS = 500
# Input splits that one table of counts is gathered from, as long as all cores have work.
SPLITS = 8
# Slots whose counts are added up together.
BLOCK = 1 << 16

INDEXED = ("part long, doc_id long, held_out boolean, n_bytes long, score double, words binary, counts binary, "
           "word binary, word_no int")


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, all lowest bytes first, which compresses well if most are small."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def index_words(frames: Iterator[pd.DataFrame], shared: Broadcast) -> Iterator[pd.DataFrame]:
    """Documents with their scores and as numbered words with counts, and each part's words.

    A document's end counts as the word without letters.
    """
    columns = [c.split()[0] for c in INDEXED.split(", ")]
    part = TaskContext.get().partitionId() << 32
    *learned, book = shared.value
    model = TextModel(*learned, Codebook(*book))
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__

    def close() -> pd.DataFrame:
        return pd.DataFrame({"part": part, "word": list(numbers), "word_no": np.arange(len(numbers))}).reindex(columns=columns)

    for frame in frames:
        for at in range(0, len(frame), PART_ROWS):
            rows = []
            few = frame.iloc[at:at + PART_ROWS]
            split = [words_of(t) for t in few["text"]]
            scores = model.log10([b" ".join(w) for w in split])
            for doc_id, held_out, text, tokens, score in zip(few["doc_id"], few["held_out"], few["text"], split, scores):
                found = Counter(tokens)
                found[b""] = 1
                words = np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found))
                counts = np.fromiter(found.values(), np.uint32, len(found))
                order = np.argsort(words)
                rows.append((part, doc_id, held_out, len((text or "").encode()), score,
                             packed(np.diff(words[order], prepend=np.uint32(0))), packed(counts[order]), None, None))
            yield pd.DataFrame(rows, columns=columns)
            if len(numbers) > PART_WORDS:
                yield close()
                numbers.clear()
                part += 1
    if numbers:
        yield close()


def count_words(texts: DataFrame) -> DataFrame:
    """Uses ``c`` of each ``word`` in ``texts`` (column ``text``); the word without letters is a text's end."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(words_of(text))
                found[b""] += 1
                if len(found) > PART_WORDS:
                    yield pd.DataFrame({"word": list(found), "c": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "c": list(found.values())})

    return texts.mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def code_words(words: DataFrame, tokens: int) -> Codebook:
    """Codes for the most frequent of the counted ``words``, whose uses are ``tokens`` in all.

    Words used once are left to be spelled, which teaches the model how new words look.
    """
    repeated = words.filter((F.col("c") > 1) & (F.length("word") > 0))
    least, coded = 2, 0
    for uses, distinct in sorted(repeated.groupBy("c").count().collect(), reverse=True):
        coded += distinct
        if coded > CODED_WORDS:
            least = uses + 1
            break
    frequent = sorted((-r.c, bytes(r.word)) for r in repeated.filter(F.col("c") >= least).collect())
    texts = words.filter(F.length("word") == 0).agg(F.sum("c")).first()[0] or 0
    return make_codebook({word: -c for c, word in frequent}, tokens - texts + sum(c for c, _ in frequent), texts)


def learn_model(texts: DataFrame, book: Codebook) -> TextModel:
    """The model of all ``texts`` (column ``text``): tasks learn side by side, and what they
    counted is added up block by block."""
    codes = texts.sparkSession.sparkContext.broadcast(tuple(vars(book).values()))

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = None
        for frame in frames:
            learner = learner or Learner(Codebook(*codes.value))
            for at in range(0, len(frame), PART_ROWS):
                learner.learn([b" ".join(words_of(t)) for t in frame["text"].iloc[at:at + PART_ROWS]])
        if learner:
            yield pd.DataFrame({"block": [-1], "data": [learner.summary().tobytes()]})
            for i, counts in enumerate(learner.counts.reshape(-1, 2 * BLOCK)):
                if counts.any():  # most counts are small, so a block shrinks to a few bits per slot
                    yield pd.DataFrame({"block": [i], "data": [compress(packed(counts), 1)]})

    def add(a: tuple[bool, bytes], b: tuple[bool, bytes]) -> tuple[bool, bytes]:
        if a[0]:
            total = unpacked(decompress(a[1])).astype(np.uint64) + unpacked(decompress(b[1]))
            return True, compress(packed(np.minimum(total, (1 << 32) - 1)), 1)
        return False, (np.frombuffer(a[1]) + np.frombuffer(b[1])).tobytes()

    def predict(value: tuple[bool, bytes]) -> bytes:
        if not value[0]:
            return value[1]
        zeros, ones = unpacked(decompress(value[1])).reshape(-1, 2).T.astype(np.float32)
        return stretch(zeros, ones).tobytes()

    cores, splits = texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions()
    learned = texts.coalesce(max(cores, splits // SPLITS)).mapInPandas(learn, "block int, data binary").rdd
    blocks = dict(learned.map(lambda r: (r.block, (r.block >= 0, bytes(r.data)))).reduceByKey(add).mapValues(predict).collect())
    summary = np.frombuffer(blocks.pop(-1)) if blocks else None
    table = np.zeros((CONTEXTS << SLOT_BITS) // BLOCK * BLOCK, np.int8).reshape(-1, BLOCK)
    for i, steps in blocks.items():
        table[i] = np.frombuffer(steps, np.int8)
    return mixed_model(table.reshape(CONTEXTS, -1), summary, book)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's log-probability, learned from those for which ``held_out`` is false.

    Texts are lower-cased (A-Z); their tokens are words (runs free of ASCII white space) and
    one end.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10-probability by smoothed word frequencies),
    ``score`` (by the mixed model) and ``bits_per_byte``.  Null and empty texts hold the end
    alone; repeated rows are learned and scored each; other columns are not read; no rows give none.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = rows.filter(~F.coalesce("held_out", F.lit(False))).select("text")
    words = materialize(count_words(training), "vocabulary")
    n, v = [x or 0 for x in words.agg(F.sum("c"), F.count(F.lit(1))).first()]
    model = learn_model(training, code_words(words, n))
    shared = docs.sparkSession.sparkContext.broadcast((model.table, model.cells, tuple(vars(model.book).values())))
    indexed = materialize(rows.mapInPandas(lambda frames: index_words(frames, shared), INDEXED), "words")
    numbered = indexed.filter("word is not null").select(F.col("part").alias("of_part"), "word", "word_no")
    by_part = numbered.join(words, "word", "left").select("of_part", "word_no", F.coalesce("c", F.lit(0)).alias("c"))

    def add_up(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        c = values.sort_values("word_no")["c"].to_numpy()
        table = np.column_stack([np.ones(len(c)), c > 0, np.log10((c + 0.5) / (n + 0.5 * (v + 1)))])
        sums = [unpacked(counts) @ table[unpacked(w).cumsum(dtype=np.int64)] for w, counts in zip(texts["words"], texts["counts"])]
        out = texts[["doc_id", "held_out", "n_bytes", "score"]].copy()
        out[["n_tokens", "n_known", "base_score"]] = np.array(sums).reshape(-1, 3)
        return out.astype({"n_tokens": "int64", "n_known": "int64"})

    texts = indexed.filter("word is null").select("part", "doc_id", "held_out", "n_bytes", "score", "words", "counts")
    out = texts.groupBy("part").cogroup(by_part.groupBy("of_part")).applyInPandas(
        add_up, "doc_id long, held_out boolean, n_bytes long, score double, n_tokens long, n_known long, base_score double")
    return out.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score",
                      "score", (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
