import random

import numpy as np
import pytest

from logscope.llm.periodic_runs import find_runs, periodic_runs


def brute_runs(words, least=1, periods=3):
    """Every run by trying each period at each place, shortest period first."""
    found = set()
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, periods * q):
                smaller = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, q))
                if not smaller:
                    found.add((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Words invented for the tests: short cycles, cycles of cycles, and disturbed ones."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 9))]
        if rng.random() < 0.4:
            unit = unit * rng.randrange(1, 5) + [rng.randrange(3)]
        words += unit * rng.randrange(1, 7)
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.randrange(3)
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        words = periodic_words(rng)
        assert find_runs(np.array(words), len(words)) == brute_runs(words), words


@pytest.mark.parametrize("words", [[7] * 5000, [1, 2] * 900 + [1], [1] * 800 + [2] + [1] * 800 + [2] + [1] * 800 + [2] + [1] * 9])
def test_long_runs(words):
    runs = find_runs(np.array(words), len(words))
    assert all(words[s + p:s + n] == words[s:s + n - p] for s, n, p in runs)
    assert max(runs, key=lambda r: r[1])[1] == len(words)


def test_fibonacci_words_have_their_known_runs():
    a, b = [0], [0, 1]
    while len(b) < 300:
        a, b = b, b + a
    assert find_runs(np.array(b), len(b)) == brute_runs(b)


def test_documents_keep_one_period(spark, monkeypatch):
    monkeypatch.setattr("logscope.llm.periodic_runs.WORDS", 3000)
    rng = random.Random(8)
    texts = {i: " ".join(f"w{w}" for w in periodic_words(rng) + periodic_words(rng)) for i in range(300)}
    texts |= {900: "a  b\tc\n" * 400 + "d", 901: "so " * 23, 902: "so " * 24, 903: " x  y " * 20}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = [w.decode() for w in text.encode().split()]
        runs = brute_runs(words, least=24) if i != 900 else [(0, 1200, 3)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_documents(odd_docs, no_docs):
    got = periodic_runs(odd_docs).collect()
    assert sorted(map(repr, (r.doc_id for r in got))) == sorted(map(repr, (r.doc_id for r in odd_docs.collect())))
    assert {r.collapsed for r in got if r.doc_id in (1, 2, 4)} == {""}
    assert periodic_runs(no_docs).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(odd_docs, periods=2)
