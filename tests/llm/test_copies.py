import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from logscope.llm import exact_dedup, simhash
from logscope.llm.components import connected_components


def classes(n, links):
    """The smallest member connected with each number, by repeated relabelling."""
    own, changed = list(range(n)), True
    while changed:
        changed = False
        for a, b in links:
            low = min(own[a], own[b])
            if own[a] != low or own[b] != low:
                own[a] = own[b] = low
                changed = True
    return own


def test_equal_texts_are_resolved(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = exact_dedup.resolve_copies(odd_docs).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_hot_groups_meet_across_salts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_ROWS", 20)
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(300)]
    got = exact_dedup.resolve_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 300
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id % 3} == {(1, 200)}
    assert all(r.kept and r.group_size == 1 for r in got if r.doc_id % 3 == 0)


def test_one_row_of_each_text_stays(odd_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
        (False, 1), (False, 3), (False, 4), (False, 6), (False, 7), (False, 8), (False, 9), (True, 0)]


def test_fingerprints_by_definition():
    text = "The quick  Brown fox\tjumps over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = " ".join(str(i * i % 1013) for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "SLICE", 64)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("block", [1024, 8])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("logscope.llm.groups.BLOCK", block)
    rng = random.Random(1)
    fps = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(400):  # clouds of fingerprints a few bits apart
        fp = rng.choice(sorted(fps))
        for _ in range(rng.randint(1, 4)):
            fp ^= 1 << rng.randrange(64)
        fps.add(fp)
    fps = np.array(sorted(fps), np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3, 1))
    want = classes(len(fps), near.tolist())
    nodes = spark.createDataFrame([(i, int(f)) for i, f in enumerate(fps.view(np.int64))], "node long, fp long")
    got = {r.node: r.component for r in connected_components(simhash.links_within(nodes, 3)).collect()}
    assert [got.get(i, i) for i in range(len(fps))] == want


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.component_id) for r in simhash.near_copies(odd_docs).collect()}
    assert {(5, 3), (3, 3), (8, 3), (1, 1), (2, 1), (4, 1), (7, 7), (9, 9)} <= got
    assert simhash.near_copies(no_docs).count() == 0 == exact_dedup.resolve_copies(no_docs).count()
    assert simhash.drop_near_copies(odd_docs).columns == odd_docs.columns


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
