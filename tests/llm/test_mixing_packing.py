import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import mixing, packing
from logscope.llm.tokens import WordTokenizer

TOKENIZER = "word_bpe_49k.json"


def test_excess_is_shared_again():
    assert mixing.water_fill([100, 100, 10], [1, 1, 2], 200, 2) == [90, 90, 20]
    assert mixing.water_fill([0, 5], [3, 1], 50, 2) == [0, 10]


def test_flow_uses_documents_of_two_sources_where_they_are_needed():
    # Pattern 1 belongs to both sources; source 0 has enough of its own.
    taken = mixing.route([100, 50, 10], [[0], [0, 1], [1]], [100, 60], 2)
    assert taken == pytest.approx([100, 50, 10])
    assert sum(mixing.route([10, 10], [[0], [0, 1]], [25, 15], 2)) == pytest.approx(40)


def test_sources_come_near_their_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 200)), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r["size"]
        taken[r.sources[0]] += r.taken
        target[r.sources[0]] = r.targets[0]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_mix_of_odd_rows(odd_docs, no_docs):
    sizes = {r.doc_id: r["size"] for r in mixing.mix_sources(odd_docs).collect()}
    assert sizes == {5: 8, 3: 8, 8: 8, 1: 0, 2: 0, 4: 0, None: 3, 6: 1, 7: 9, 9: 80_000}
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.repeat_by_mix(odd_docs).columns == odd_docs.columns
    both = odd_docs.withColumn("source", F.array("source", F.lit("z")))
    assert mixing.mix_sources(both).count() == odd_docs.count()


def test_word_ids_equal_whole_texts(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = [r.text for r in odd_docs.collect()] + [
        "İstanbul's Ǆ ½cup áb x y <|endoftext|> <|ENDOFTEXT|> don't they'll _a_ 12ab, (end)...", "q́ ́ \x00 \x1c a\x85b", "---"]
    want = [np.array(i.ids, "<u4").tobytes() for i in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert WordTokenizer(path).ids(texts) == want


@pytest.mark.parametrize("waiting", [packing.WAITING, 100])
def test_every_token_lies_in_one_piece(odd_docs, no_docs, monkeypatch, waiting):
    monkeypatch.setattr(packing, "WAITING", waiting)
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    ids = {r.doc_id: words.ids([r.text])[0] + packing.END for r in docs.collect()}
    pieces = packing.pack(docs, TOKENIZER, length=256).collect()
    joined, sequences = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert (p.start, p.doc_tokens) == (joined[p.doc_id], len(ids[p.doc_id]) // 4)
        assert p.ids_crc32 == crc32(ids[p.doc_id][4 * p.start:4 * (p.start + p.length)])
        joined[p.doc_id] += p.length
    assert joined == {i: len(x) // 4 for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 and n <= 256 for n in sequences.values())
    assert packing.pack(no_docs, TOKENIZER).count() == 0


def test_sequences_follow_the_target_shares():
    packer = packing.Packer({"a": 0.75, "b": 0.25}, 100, 0)
    for i in range(60):
        packer.add("a", i, 0, bytes(4 * 30), 30)
        packer.add("b", 100 + i, 0, bytes(4 * 10), 10)
    packer.fill_all(0)
    for upto in range(4, 23):  # all sequences so far, not just the last ones
        of_b = sum(r[2] for r in packer.rows if r[0] >= 100 and r[5] <= upto)
        assert abs(of_b - 25 * (upto + 1)) <= 30


def test_plain_words_are_encoded_without_searching_them():
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    searched, search = [], words.full

    class Search:
        def encode_batch_fast(self, texts, **options):
            searched.extend(texts)
            return search.encode_batch_fast(texts, **options)
    words.full = Search()
    texts = ["plain words, éclair! plain", "İ", "İ{ İ"]  # the last letter is two signs in lower case
    want = [np.array(i.ids, "<u4").tobytes() for i in search.encode_batch(texts, add_special_tokens=False)]
    assert [words.ids([t])[0] for t in texts] == want
    assert sorted(searched) == ["!", ",", "İ", "İ{"]
