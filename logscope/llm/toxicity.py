"""Toxicity of texts by a convolutional network over hashed word embeddings.

A word is the sum of the embeddings of its hash and of its beginnings' hashes, so inflected and
compound words share what is learned.  Filters of several widths run over the words, each
keeps its highest response, and a logistic unit weighs these.  Decision thresholds are
calibrated for the language that a text's most common words show.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.session import materialize

BUCKETS, DIMS, FILTERS, WIDTHS = 1 << 15, 12, 8, (1, 2, 3)
# Rounds of learning over all texts: as many as make up this number of texts, within the bounds.
# In each round a learner goes over its texts PASSES times.
ROUND_TEXTS, ROUNDS, PASSES = 15_000, (2, 5), 2
RATE, DROPPED = 0.1, 0.3
# Texts that one learner takes before there is a second, and input splits of a learner when all cores have one.
LEARNER_TEXTS, SPLITS = 3000, 8
# Logits of the texts held back are counted in steps of this size.
STEP = 1 / 64
# Toxic texts of a language needed to calibrate a threshold of its own.
CALIBRATED = 20
DECISION = 0.7
# Rows whose words are looked up together.
ROWS = 1000
# Longest beginnings of a word that are hashed.
BEGINNINGS = (99, 4, 6, 8)
EDGES = b".,;:!?%$&*#|()[]\"'-"
# Common words that tell a text's language.
COMMON_WORDS = {
    "en": "the of and to in is that for it was with by this are from",
    "de": "der die und das von zu mit den ist nicht ein eine für auf des",
    "fr": "le la les et des en un une du est que pour dans qui sur",
    "es": "el la los de que y en un una por con para las se del",
}
LANGUAGE_OF = {w.encode(): [k for k, v in COMMON_WORDS.items() if w in v.split()]
               for v in COMMON_WORDS.values() for w in v.split()}

# Column of each filter's part for each word of its window, and the filter it belongs to.
PART = [(f + i * FILTERS, j) for i, w in enumerate(WIDTHS) for j in range(w) for f in range(FILTERS)]
FILTER, SHIFT = (np.array(x) for x in zip(*PART))


def language(words: list[bytes]) -> str:
    """The language whose common words the text holds most of; "" without any."""
    votes: Counter = Counter()
    for w, uses in Counter(filter(LANGUAGE_OF.__contains__, words)).items():
        for k in LANGUAGE_OF[w]:
            votes[k] += uses
    return max(votes, key=lambda k: (votes[k], k)) if votes else ""


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def numbered(texts: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray]:
    """The texts as numbers of their distinct words, and the hashes of these words and their beginnings."""
    # A counter of its own: a factory that refers to the words would keep them in memory.
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = [np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts]
    words = [w.strip(EDGES) for w in numbers]
    return ids, np.array([[crc32(w[:n], n) for w in words] for n in BEGINNINGS], np.int64).T % BUCKETS


def respond(parts: np.ndarray) -> np.ndarray:
    """Each filter's response at each word, from the words' parts; windows may pass the end."""
    out, at = np.zeros((len(parts), len(WIDTHS) * FILTERS), np.float32), 0
    for i, width in enumerate(WIDTHS):
        for j in range(width):
            out[:max(len(parts) - j, 0), i * FILTERS:(i + 1) * FILTERS] += parts[j:, at:at + FILTERS]
            at += FILTERS
    return out


@dataclass
class Network:
    embedding: np.ndarray
    filters: np.ndarray
    out: np.ndarray
    bias: float
    thresholds: dict[str, float]

    def parts(self) -> tuple:
        return self.embedding, self.filters, self.out, self.bias, self.thresholds

    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        ids, rows = numbered(texts)
        parts = sum(self.embedding[rows[:, i]] for i in range(rows.shape[1])) @ self.filters
        return np.array([np.maximum(respond(parts[i]).max(axis=0), 0) @ self.out if len(i) else 0.0 for i in ids]) + self.bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; the threshold of a text's language lies at DECISION."""
        words = [words_of(t) for t in texts]
        shift = [self.thresholds.get(language(w), self.thresholds[""]) for w in words]
        return 1 / (1 + np.exp(-np.clip(self.logits(words) - shift + np.log(DECISION / (1 - DECISION)), -30, 30)))


class Learner:
    """Corrects a network text by text, by gradient steps scaled by past gradients (Adagrad).

    ``weights`` are the embedding, the filters, the output weights and the bias; ``past`` are the
    sums of squared gradients of all but the bias.
    """

    def __init__(self, weights: list[np.ndarray], past: list[np.ndarray], heavy: float, seed: tuple[int, ...]):
        self.started, self.before = weights, past
        self.weights, self.past = [w.copy() for w in weights], [p.copy() for p in past]
        self.heavy, self.rng, self.texts = heavy, np.random.default_rng(seed), 0

    def learn(self, texts: list[list[bytes]], toxic: np.ndarray) -> None:
        """Go over the texts PASSES times."""
        ids, rows = numbered(texts)
        self.texts += len(texts)
        for _ in range(PASSES):
            for i in self.rng.permutation(len(texts)):
                # A part of the words is left out each time, so that no few words speak for all.
                self._correct(rows[ids[i][self.rng.random(len(ids[i])) >= DROPPED]], toxic[i])

    def _correct(self, ids: np.ndarray, toxic: int) -> None:
        if not len(ids):
            return
        embedding, filters, out, bias = self.weights
        x = embedding[ids].sum(axis=1)
        responses = respond(x @ filters)
        top = responses.argmax(axis=0)
        pooled = np.maximum(responses[top, np.arange(len(top))], 0)
        error = float(toxic - 1 / (1 + np.exp(-np.clip(pooled @ out + bias[0], -30, 30)))) * (self.heavy if toxic else 1)
        if abs(error) < 0.01:
            return
        place = top[FILTER] + SHIFT
        use = (place < len(x)) & (pooled[FILTER] > 0)
        place, part = place[use], np.flatnonzero(use)
        pull = (error * out[FILTER[part]])[:, None]
        to_words, to_filters = pull * filters[:, part].T, pull * x[place]
        grad = error * pooled
        self.past[2] += grad**2
        out += RATE * grad / np.sqrt(self.past[2])
        bias += RATE * 0.1 * error
        self.past[1][:, part] += to_filters.T**2
        filters[:, part] += RATE * to_filters.T / np.sqrt(self.past[1][:, part])
        if not len(place):
            return
        touched, which = np.unique(ids[place], return_inverse=True)
        total = np.zeros((len(touched), DIMS), np.float32)
        np.add.at(total, which.reshape(len(place), -1), to_words[:, None, :])
        self.past[0][touched] += total**2
        embedding[touched] += RATE * total / np.sqrt(self.past[0][touched])

    def summary(self) -> np.ndarray:
        """How far each weight has moved and how strongly texts pulled at it, to be added up over learners."""
        moved = flat(self.weights) - flat(self.started)
        pulled = np.append(flat(self.past) - flat(self.before), np.float32(self.texts))
        return np.stack([pulled, pulled * moved, pulled * pulled])


def flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def first_weights(seed: int = 0) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    filters = len(WIDTHS) * FILTERS
    drawn = rng.normal(0, 0.1, (BUCKETS, DIMS)), rng.normal(0, 0.3, (DIMS, len(PART))), rng.normal(0, 0.3, filters), np.array([-2.0])
    return [x.astype(np.float32) for x in drawn]


def train(labelled: DataFrame) -> Network:
    """The network learned from all rows of ``labelled`` (``text``, ``y`` 0 or 1, ``held`` boolean).

    In each round, tasks learn side by side from the same weights.  A weight then moves by the
    mean of the learners' moves, each counting by how strongly its texts pulled at that weight.
    Rows that are ``held`` back calibrate the thresholds.
    """
    weights = first_weights()
    past = [np.full_like(w, 1e-3) for w in weights[:3]]
    texts_of = {(r.held, r.y): r["count"] for r in labelled.groupBy("held", "y").count().collect()}
    clean, toxic = texts_of.get((False, 0), 0), texts_of.get((False, 1), 0)
    if not clean or not toxic:
        return Network(*weights[:3], float(weights[3][0]), {"": 0.0})
    context, heavy = labelled.sparkSession.sparkContext, min(10.0, clean / toxic)
    texts = labelled.filter("not held").select("text", "y")
    splits = texts.rdd.getNumPartitions()
    texts = texts.coalesce(min(-(-(clean + toxic) // LEARNER_TEXTS), max(context.defaultParallelism, splits // SPLITS)))

    def moves(turn: int, shared: Broadcast) -> np.ndarray:
        def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            learner = Learner(*shared.value, heavy, (turn, TaskContext.get().partitionId()))
            for frame in frames:
                for at in range(0, len(frame), ROWS):
                    part = frame.iloc[at:at + ROWS]
                    learner.learn([words_of(t) for t in part["text"]], part["y"].to_numpy())
            if learner.texts:
                yield pd.DataFrame([(i, x.tobytes()) for i, x in enumerate(learner.summary())], columns=["row", "data"])

        def add(a: bytes, b: bytes) -> bytes:
            return (np.frombuffer(a, np.float32) + np.frombuffer(b, np.float32)).tobytes()
        found = texts.mapInPandas(learn, "row int, data binary").rdd.map(lambda r: (r.row, bytes(r.data))).reduceByKey(add, 3).collect()
        return np.stack([np.frombuffer(data, np.float32) for _, data in sorted(found)])

    ends = np.cumsum([w.size for w in weights])[:-1]
    for turn in range(min(max(ROUND_TEXTS // (clean + toxic), ROUNDS[0]), ROUNDS[1])):
        shared = context.broadcast((weights, past))
        pulled, moved, squares = moves(turn, shared)
        shared.destroy()
        pulled = np.maximum(pulled, np.float32(1e-30))
        weights = [w + m.reshape(w.shape) for w, m in zip(weights, np.split(moved / pulled, ends))]
        past = [p + m.reshape(p.shape) for p, m in zip(past, np.split(squares / pulled, ends))]
    net = Network(*weights[:3], float(weights[3][0]), {"": 0.0})
    shared = context.broadcast(net.parts())

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = Network(*shared.value)
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part = frame.iloc[at:at + ROWS]
                words = [words_of(t) for t in part["text"]]
                yield pd.DataFrame({"step": np.rint(network.logits(words) / STEP).astype(np.int64), "y": part["y"].to_numpy(),
                                    "language": [language(w) for w in words]})

    steps = labelled.filter("held").select("text", "y").mapInPandas(place, "step long, y int, language string")
    held = steps.groupBy("step", "y", "language").count().toPandas()
    if len(held):
        times = held["count"].to_numpy()
        net.thresholds = thresholds(held["step"].to_numpy() * STEP, held["y"].to_numpy(), held["language"].tolist(), (times, times))
    return net


def thresholds(logits: np.ndarray, toxic: np.ndarray, languages: list[str],
               stands_for: tuple[float | np.ndarray, float | np.ndarray] = (1.0, 1.0)) -> dict[str, float]:
    """The logit that tells the classes apart best, by language and ("") over all: the middle of
    the widest step among those with the highest F1, each clean and each toxic logit counting as
    many texts as it ``stands_for`` (a number, or one for each logit)."""
    def best(z: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
        if not y.any() or y.all():
            return 0.0
        order = np.argsort(z)
        z, y, weight = z[order], y[order], weight[order]
        hit, flagged = (w[::-1].cumsum()[::-1] for w in (weight * y, weight))
        step = np.diff(z, prepend=z[0] - 2)
        f1 = np.where(step > 0, 2 * hit / (flagged + hit[0]), 0)  # equal logits stay together
        step = np.where(f1 >= f1.max() - 1e-9, step, -1)
        i = int(step.argmax())
        return float(z[i] - step[i] / 2)
    names, weight = np.array(languages), np.where(toxic == 1, stands_for[1], stands_for[0])
    out = {"": best(logits, toxic, weight)}
    for k in set(languages) - {""}:
        if (weight * toxic)[names == k].sum() >= CALIBRATED:
            out[k] = best(logits[names == k], toxic[names == k], weight[names == k])
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7) for every document.

    ``labels`` holds ids and labels (0 or 1); those of documents for which ``held_out`` is true
    are not used.  Scores depend on the text alone.  Null and empty texts get the score of a text without
    signs; repeated rows are scored each; null labels are skipped; without labels of both
    classes every text gets that low score.  Other columns are not read; no rows give none.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    known = labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("int").alias("y")).filter("y is not null").distinct()
    # A merge join deals the texts by the hash of their ids, so every learner gets a mixture.
    labelled = (rows.filter(~F.col("held_out")).select("doc_id", "text").join(known.hint("merge"), "doc_id")
                .select("text", "y", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held")))
    net = train(materialize(labelled, "labelled"))
    shared = docs.sparkSession.sparkContext.broadcast(net.parts())

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = Network(*shared.value)
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part = frame.iloc[at:at + ROWS]
                found = network.scores(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "held_out": part["held_out"], "score": found,
                                    "predicted": (found >= DECISION).astype(np.int32)})

    return rows.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those predicted toxic, all columns unchanged."""
    toxic = (score_toxicity(docs, labels, held_out, doc_id, text).filter("predicted = 1")
             .select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("__id")).distinct())
    rows = docs.withColumn("__id", F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63)))
    return rows.join(toxic, "__id", "left_anti").drop("__id")
