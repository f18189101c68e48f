import random
import re

import numpy as np
import pytest

from logscope.llm import licences, personal_data, vector_links

# Invented personal data; the card and account numbers are published test numbers.
TEXT = ("Write to jo.do@mail.example.org, a@b.co_x@y.zz or x@y. Host 10.0.0.255 not 10.0.0.256 but 1.2.3.4.5.6.7.8; "
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +44 (20) 5550-0199 or +1 2, IBAN GB82 WEST 1234 5698 7654 32 😀 z@q.io")


def base_spans(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(k, m.start(), m.end()) for k, m in found]


def test_spans_match_plain_patterns(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = [TEXT, "0000.01.002.0003 99999999999999999999.1.1.1", "1." * 50 + "1", "1001.2.3.4 1.2.3.00255 1.2.0256.4 99.2.3.1000"]
    texts += ["".join(rng.choices("a@.1 -+(9:4_%", k=200)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.kind in ("email", "ip", "card", "phone")] == base_spans(text), text
    assert [TEXT[s.start:s.end] for s in got[0] if s.kind == "iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert max(s.score for s in got[0] if s.kind == "phone") > 0.8
    odd = personal_data.find_personal_data(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r.spans for r in odd)
    assert personal_data.find_personal_data(no_docs).count() == 0


def found(spark, kind, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    return [[t[s.start:s.end] for s in got[i] if s.kind == kind] for i, t in enumerate(texts)]


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers in invented sentences.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} Deutsche Bank", f"IBAN {german} BIC COBADEFFXXX", f"{british} A new line", f"{german} 12 May", f"{german}X"]
    assert found(spark, "iban", texts) == [[german], [german], [british], [german], []]


def test_local_numbers_far_from_their_word_and_at_the_end(spark):
    # Invented numbers.
    texts = ["Please call our office in the morning at 030 123 4567 or write", "call 030 123 4567.", "call 030 123 4567.5", "at 030 123 4567 or"]
    assert found(spark, "local_phone", texts) == [["030 123 4567"], ["030 123 4567"], [], []]


def test_very_long_runs_take_linear_time(spark):
    text = "1" * 300_000 + " " + "a" * 300_000 + "@ +1" + " " * 300_000
    assert personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans == []


def test_licence_families(spark, odd_docs, no_docs):
    texts = {"Some prose.\nLicensed under the Apache License, Version 2.0.\nMore.": ["Apache-2.0"],
             "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
             "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC", "MIT"],
             "She lost her driving licence in Rome.": [], "The license of the bar was revoked in March.": []}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert [got[i].licences for i in range(len(texts))] == list(texts.values())
    assert [got[i].unidentified for i in range(len(texts))] == [0, 0, 0, 1, 1]
    assert {tuple(r.licences) for r in licences.scan_licences(odd_docs).collect()} == {()}
    assert licences.scan_licences(no_docs).count() == 0
    assert all(re.search(licences.MENTIONS, n.lower()) for notices in licences.NOTICES.values() for n in notices)


def test_wrapped_and_varied_licence_notices(spark):
    header = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}"
              " as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    texts = {header.format("General Public License"): ["GPL"], header.format("Lesser General Public\nLicense"): ["LGPL"],
             "This text is available under CC BY-SA 4.0.": ["CC-BY-SA"],
             "This text is available under Creative Commons Attribution 4.0 International.": ["CC-BY"]}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert [got[i].licences for i in range(len(texts))] == list(texts.values())


def test_notices_that_resemble_another_licence(spark):
    texts = {"This program is licensed under the GNU Affero General Public License, version 3.": ["AGPL"],
             "This program is made available under the Eclipse Public License 2.0.": ["EPL-2.0"],
             "This project is not licensed under the terms of the MIT license.": [],
             "This work is licensed under the terms of the House Public License 2.0.": [],
             "This project is licensed under the terms of the ISC license.": ["ISC"],
             "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"], "Released under the Unlicense.": ["Unlicense"],
             "Wir gehen mit dem Hund in den Park.\nEr spielt mit dem Ball.": []}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert [got[i].licences for i in range(len(texts))] == list(texts.values())
    notices = [(i, k, n) for i, (k, n) in enumerate((k, n) for k, v in licences.NOTICES.items() for n in v)]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(notices, "doc_id long, family string, text string")).collect()}
    assert [(n, got[i].licences) for i, _, n in notices] == [(n, [k]) for _, k, n in notices]


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("logscope.llm.groups.BLOCK", block)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((80, 16))
    x = np.vstack([centres, centres[rng.integers(0, 8, 300)] + rng.normal(0, 0.25, (300, 16))]).astype(np.float32)
    x = np.vstack([x, x[:5], 2 * x[5:9]])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 7]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all((got[10_000 + i].n_links, got[10_000 + i].kept) == (0, True) for i in range(len(odd)))
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
