import gc
import math
import random
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import context_mixing, lm_score, quality, toxicity
from logscope.llm.text import remainder_of_id

SYLLABLES = "ka lo mi ne ru ta so ve".split()


def invented_text(rng, words, extra=()):
    """Random syllables as prose, made up for these tests."""
    out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(out[:words // 2] + list(extra) + out[words // 2:])


def learned(texts):
    learner = context_mixing.Learner()
    learner.learn(texts)
    table = np.stack([context_mixing.stretch(*c.reshape(-1, 2).T.astype(np.float32)) for c in learner.counts])
    return context_mixing.mixed_model(table, learner.summary())


def test_spelling_is_a_distribution():
    rng = random.Random(2)
    words = [w.encode() for w in invented_text(rng, 3000).split()]
    model = learned(words)
    # All first bytes' probabilities sum to one: walk the tree of bits for one-byte words plus end.
    known, other = model.log10([b"kalo", b"mine"]).sum(), model.log10([b"xqzj", b"wwww"]).sum()
    assert other < known - 4 and known < 0
    ends = 10 ** model.log10([bytes([b]) for b in range(256) if b != 10])
    assert ends.sum() + 10 ** model.log10([b""])[0] < 1


def test_frequent_words_have_short_codes():
    rng = random.Random(9)
    words = invented_text(rng, 5000).encode().split()
    book = context_mixing.make_codebook(dict(Counter(words)), others=100, texts=10)
    assert (0.5 ** book.lengths).sum() == pytest.approx(1)
    text = b" ".join(words)
    assert book.lengths[book.symbols([text])[0]].sum() < len(text) * 8 / 4
    new = [b"", b"kalox", b"kalo x", b"xkalo", b"kal", b"kalka lo", b"kal kalo"]
    assert len({tuple(s) for s in book.symbols(new)}) == len(new)


def test_word_order_and_repeated_phrases_count(spark):
    rng = random.Random(6)
    cycle = "kalo mine ruta sove lomi neru taso veka".split()
    def prose(n):
        at = rng.randrange(8)
        return [cycle[(at + i) % 8] for i in range(n)]
    ordered = prose(40)
    new = "".join(rng.choices("bcdfghjq", k=60))
    rows = [(i, " ".join(prose(40))) for i in range(200)]
    rows += [(1000, " ".join(ordered)), (1001, " ".join(sorted(ordered))), (1002, new), (1003, f"{new} {new}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_score.score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert got[1000] > got[1001] + 5
    assert got[1003] > 1.6 * got[1002]


def test_long_texts_go_in_pieces(monkeypatch):
    rng = random.Random(7)
    text = invented_text(rng, 2000).encode()
    model = learned([text])
    whole = model.log10([text, b"kalo"])
    monkeypatch.setattr(context_mixing, "WINDOW", 4000)
    pieces = model.log10([text, b"kalo"])
    assert pieces[1] == pytest.approx(whole[1]) and pieces[0] == pytest.approx(whole[0], rel=0.1)


def test_base_score_by_definition(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(lm_score, "PART_WORDS", 5)
    monkeypatch.setattr(lm_score, "PART_ROWS", 2)
    docs = odd_docs.filter("doc_id is not null")
    got = lm_score.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    rows = [(r.doc_id, (r.text or "").lower().split() + ["\n"]) for r in docs.collect()]
    c = Counter(w for i, words in rows if i % 2 for w in words)
    n, v = sum(c.values()), len(c)
    want = sorted((i, len(ws), sum(c[w] > 0 for w in ws), n, round(sum(math.log10((c[w] + .5) / (n + .5 * (v + 1))) for w in ws), 4)) for i, ws in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert lm_score.score_texts(no_docs, F.lit(False)).count() == 0


def test_held_out_prose_is_likelier_than_noise(spark):
    rng = random.Random(3)
    rows = [(i, invented_text(rng, 60), "x") for i in range(300)]
    rows += [(1000 + i, " ".join("".join(rng.choices("bcdfghjq", k=6)) for _ in range(60)), "x") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in lm_score.score_texts(docs, (F.col("doc_id") >= 250)).collect()}
    assert max(got[i].bits_per_byte for i in range(250, 300)) < min(got[1000 + i].bits_per_byte for i in range(20))


def test_toxic_words_are_learned(spark, odd_docs, no_docs):
    rng = random.Random(4)
    bad = ["grobnik", "schmutzfink", "zankhals"]  # made-up insults
    rows = [(i, invented_text(rng, 40, rng.choices(bad, k=3) if i % 4 == 0 else ())) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    held_out = remainder_of_id(F.col("doc_id"), 3) == 1
    got = [r for r in toxicity.score_toxicity(docs, labels, held_out).collect() if r.held_out]
    right = [r.predicted == (r.doc_id % 4 == 0) for r in got]
    assert len(got) > 100 and np.mean(right) > 0.95
    odd = toxicity.score_toxicity(odd_docs, labels.withColumn("toxic", F.lit(None)), F.lit(False)).collect()
    assert len(odd) == odd_docs.count() and {r.predicted for r in odd} == {0}
    assert toxicity.score_toxicity(no_docs, labels, F.lit(False)).count() == 0
    assert toxicity.drop_toxic(odd_docs, labels, F.lit(False)).columns == odd_docs.columns


def test_every_labelled_text_is_learned(spark, monkeypatch):
    rng = random.Random(8)
    # Invented texts with made-up insults; the clean ones alone are more than 3,000.
    bad = ["grobnik", "schmutzfink", "zankhals", "plumpsack", "quengler", "wirrkopf"]
    rows = [(i, invented_text(rng, 12, [bad[i // 10 % 6]] * 2 if i % 10 == 0 else ()), int(i % 10 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned_from = []
    train = toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda labelled: learned_from.append(labelled.count()) or train(labelled))
    monkeypatch.setattr(toxicity, "LEARNER_TEXTS", 1500)  # several learners, whose moves are joined
    got = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") >= 3800).filter("held_out").collect()
    assert learned_from == [3800]
    assert np.mean([r.predicted == (r.doc_id % 10 == 0) for r in got]) > 0.95


def test_words_of_scored_texts_are_let_go():
    word = b"kalomine-" * 3
    gc.disable()
    try:
        before = sys.getrefcount(word)
        toxicity.numbered([[word, b"ruta"], [word]])
        assert sys.getrefcount(word) == before
    finally:
        gc.enable()


def test_thresholds_follow_the_share_of_toxic_texts():
    # Invented scores: one clean text in ten scores above the weaker half of the toxic ones.
    logits = np.array([-3.0] * 90 + [1.5] * 10 + [1.0] * 50 + [3.0] * 50)
    toxic = np.repeat([0, 1], 100)
    assert toxicity.thresholds(logits, toxic, [""] * 200)[""] < 1
    assert 1.5 < toxicity.thresholds(logits, toxic, [""] * 200, (50.0, 1.0))[""] < 3


def test_quality_learns_text_and_shrinks_small_sites(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        good = i % 5 != 0
        text = invented_text(rng, 40) if good else " ".join(w + "%%%" for w in invented_text(rng, 40).split())
        rows.append((i, text, "small" if i < 2 else f"s{i % 3}", "en", int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    labels = docs.select("doc_id", "quality")
    got = {r.doc_id: r for r in quality.score_quality(docs.drop("quality"), labels, F.col("doc_id") % 3 == 1).collect()}
    assert np.mean([got[i].kept == (i % 5 != 0) for i in range(600) if i % 3 == 1]) > 0.97
    assert abs(got[0].site_rate - 0.8) < 0.05  # two documents move a site little
    odd = quality.score_quality(odd_docs, labels, F.lit(False)).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_quality(no_docs, labels, F.lit(False)).count() == 0


def test_quality_groups_that_differ_keep_their_rates(spark):
    groups = spark.createDataFrame([(90.0, 100.0, 0.5), (10.0, 100.0, 0.5)], "good double, n double, prior double")
    alike = spark.createDataFrame([(50.0, 100.0, 0.5), (51.0, 100.0, 0.5)], "good double, n double, prior double")
    assert quality._strength(groups, "prior") < 5 < quality._strength(alike, "prior")
