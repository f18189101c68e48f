"""Licence notices in documents, found with Spark's own functions and models.

A logistic regression over word n-grams, trained on known notices and on ordinary paragraphs,
names the licence family of every paragraph or none.  The probability needed is calibrated on
ordinary paragraphs that it was not trained on, and a prediction counts only if the paragraph
holds most of a known notice of that family with all words that name the licence, no word that
names a stricter variant, and no negation.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The usual short notices of each family, without names and years.
NOTICES = {
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "This project is released under the Apache 2.0 license.",
                   "You may not use this file except in compliance with the Apache License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GPL version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["Licensed under the GNU Lesser General Public License.", "Released under the LGPL version 2.1.",
             "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "BSD": ["Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "Available under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Available under Creative Commons Attribution 4.0 International."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Available under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "Available under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License."],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.", "Available under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License."],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.", "Released under the AGPL version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "EPL-2.0": ["Licensed under the Eclipse Public License 2.0.",
                "This program is made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Released under the ISC License.", "This project is licensed under the terms of the ISC license.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain."],
    "CC0": ["Released under CC0 1.0.", "Dedicated to the public domain under CC0."],
}
# Ordinary sentences with the words of notices.
OTHERS = ["The driver was licensed in May.", "The mayor released a statement under pressure.", "This work is never done.",
          "Version 2.0 of the film was released to the public.", "A new license plate costs forty dollars.",
          "The general public is invited to the opening.", "He was released under the terms of the agreement.",
          "Permission to enter the source of the river was granted.", "The state licenses doctors and nurses."]
# Words of notices that say little by themselves.
USUAL = ("and any are at available by can charge code copy except file for form free in international may not or person "
         "project style subject to under use with without you")
# Words that name a licence or a variant of one.  A paragraph must hold those of the notice that it matches.
NAMES = ("affero agpl apache attribution bsd by cc cc0 eclipse gnu gpl isc lesser lgpl mit mozilla nc noncommercial sa "
         "sharealike unlicense").split()
# Words that turn a notice of a family into one of another licence.
VARIANTS = {"GPL": "affero agpl lesser lgpl", "LGPL": "affero agpl", "CC-BY": "nc nd noncommercial noderivatives sa sharealike",
            "CC-BY-SA": "nc noncommercial", "CC-BY-NC": "nd noderivatives sa sharealike"}
NEGATIONS = [f"{no} {said}" for no in ("not", "never", "longer", "t")
             for said in ("available", "covered", "distributed", "governed", "licensed", "released", "subject", "under")]
UNKNOWN = "unknown"
# The most ordinary paragraphs used for training and as many for calibration, and the documents they
# come from (a hash order picks both).
ORDINARY = 500
# Share of a known notice's word pairs that a paragraph must hold.
CONFIRMED = 0.6
# Neighbouring lines that a wrapped notice may take.
WRAPPED = 4
# Lines with one of these mention a licence, whether or not it is known.
MENTIONS = "licens|licenc|copyright|public domain|redistribut|hereby granted|gpl|cc0|cc by|creative commons"


def grams(paragraph: Column) -> Column:
    """Words and word pairs in lower case."""
    words = F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: F.contains(p, F.lit(" "))))


def telling_words(besides: list[str] = ()) -> list[str]:
    """Words of the known notices such that a text without any of them cannot hold the share
    CONFIRMED of a notice: leaving them out takes too many of its words and pairs.

    Words outside ``besides`` are preferred, which gives a second list: a notice needs a word of each.
    """
    usual = {*re.findall(r"\w+", " ".join(OTHERS).lower()), *USUAL.split()}
    telling: set[str] = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = re.findall(r"[a-z0-9]+", notice.lower())
        held = {(w,) for w in words} | set(zip(words, words[1:]))
        left = held
        while len(left) >= CONFIRMED * len(held):
            best = max(sorted({w for g in left for w in g}),
                       key=lambda w: (w not in besides, w in telling, w not in usual and len(w) > 1, len(w)))
            telling.add(best)
            left = {g for g in left if best not in g}
    return sorted(telling)


def mentions(text: Column) -> Column:
    return F.lower(text).rlike(MENTIONS)


def worth_reading(text: Column, telling: list[str]) -> Column:
    """Whether a text holds a telling word or mentions a licence.  Words are grouped by their first
    letter, so most places of a text are passed by after one comparison."""
    ends: dict[str, list[str]] = {}
    for w in telling:
        ends.setdefault(w[0], []).append(w[1:])
    words = "|".join(f"{k}(?:{'|'.join(v)})" for k, v in ends.items())
    return F.lower(text).rlike(rf"\b(?:{words})\b|{MENTIONS}")


def paragraphs(text: Column) -> Column:
    return F.split(text, r"[\r\n]+")


def ordinary_paragraphs(rows: DataFrame) -> list[str]:
    """Up to twice ORDINARY paragraphs that mention no licence, from whole texts."""
    picked = [r.doc_id for r in rows.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDINARY).collect()]
    lines = rows.filter(F.col("doc_id").isin(picked)).select("doc_id", F.posexplode(paragraphs(F.col("text"))).alias("i", "paragraph"))
    return [r.paragraph for r in lines.filter(~mentions(F.col("paragraph"))).orderBy(F.xxhash64("doc_id", "i"), "doc_id", "i", "paragraph")
            .limit(2 * ORDINARY).collect()]


def train_classifier(spark: SparkSession, ordinary: list[str]) -> tuple[PipelineModel, list[str], float]:
    """The model, its classes and the least probability of a notice.

    Every other ordinary paragraph is kept back, and the least probability lies above theirs.
    """
    names = [*NOTICES, UNKNOWN]
    # Notices come with text around them, so each is learned alone and within ordinary words.
    known = [(p, float(names.index(k)), 20.0) for k, v in NOTICES.items() for p in v]
    other = [(p, float(len(NOTICES)), 5.0) for p in OTHERS] + [(p, float(len(NOTICES)), 1.0) for p in ordinary[::2]]
    rows = (spark.createDataFrame(known + other, "paragraph string, label double, weight double")
            .withColumn("grams", grams(F.col("paragraph"))).repartition(1))
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=1 << 14, binary=True),
        LogisticRegression(featuresCol="counts", weightCol="weight", regParam=0.001, maxIter=40, standardization=False,
                           family="multinomial"),
    ]).fit(rows)
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    kept_back = spark.createDataFrame([(p,) for p in ordinary[1::2] or OTHERS], "paragraph string").withColumn("grams", grams(F.col("paragraph")))
    highest = model.transform(kept_back).agg(F.max(best)).first()[0]
    return model, names, max(0.5, (1 + highest) / 2 if highest < 0.9 else highest)


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document id with its licence notices.

    Returns ``doc_id``, ``licences`` (the families found, in order of name), ``probability`` (of the surest
    notice, else null), ``notice`` (its paragraph, else null) and ``unidentified`` (paragraphs that
    mention a licence but belong to no notice found).  Paragraphs are lines; a notice may be wrapped
    over WRAPPED of them.  Null and empty texts have no notices; rows that repeat an id are taken
    together; other columns are not read; no rows give none.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    model, names, least = train_classifier(spark, ordinary_paragraphs(rows))
    telling = telling_words()
    second = telling_words(besides=telling)

    def holding(words: list[str]) -> Column:
        return F.transform("lines", lambda line: F.lower(line).rlike(rf"\b(?:{'|'.join(words)})\b"))

    # Each line is searched once for each list; then lines with a telling word are joined with their neighbours.
    lines = (rows.filter(worth_reading(F.col("text"), telling))
             .select("doc_id", F.xxhash64("text").alias("of"), paragraphs(F.col("text")).alias("lines"))
             .withColumn("told", holding(telling))
             .withColumn("backed", F.when(F.exists("told", lambda told: told), holding(second))))
    spans = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(back).alias("back")) for n in range(1, WRAPPED + 1) for back in range(n)])

    def around(i: Column) -> Column:
        """The paragraphs of one to WRAPPED lines in which line ``i`` is the first with a telling word."""
        inside = F.filter(spans, lambda s: (s["back"] <= i) & (i - s["back"] + s["n"] <= F.size("lines"))
                          & ~F.exists(F.slice("told", i - s["back"] + 1, s["back"]), lambda told: told)
                          & (F.exists(F.slice("backed", i - s["back"] + 1, s["n"]), lambda backed: backed)
                             | (s["n"] == 1) & mentions(F.col("lines")[i])))
        return F.transform(inside, lambda s: F.struct(
            (i - s["back"]).alias("first"), (i - s["back"] + s["n"] - 1).alias("last"),
            F.array_join(F.slice("lines", i - s["back"] + 1, s["n"]), " ").alias("paragraph")))

    def found(line: Column, i: Column) -> Column:
        alone = F.array(F.struct(i.alias("first"), i.alias("last"), line.alias("paragraph")))
        return F.when(F.col("told")[i], around(i)).when(mentions(line), alone)
    windows = F.flatten(F.filter(F.transform("lines", found), lambda w: w.isNotNull()))
    candidates = (lines.select("doc_id", "of", F.explode(windows).alias("w")).select("doc_id", "of", "w.*")
                  .withColumn("grams", grams(F.col("paragraph"))))

    scored = model.transform(candidates).withColumn("p", vector_to_array("probability"))
    family = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)

    # The notices' words are worked out once and stand in the plan as constants.
    notices = spark.createDataFrame([(k, p) for k, v in NOTICES.items() for p in v], "family string, notice string")
    templates = [(r.family, set(r.grams)) for r in notices.select("family", grams(F.col("notice")).alias("grams")).collect()]
    held, plain = F.lit(False), ~F.arrays_overlap("grams", F.lit(NEGATIONS))
    for k, t in templates:
        most = F.size(F.array_intersect("grams", F.lit(sorted(t)))) >= CONFIRMED * len(t)
        named = sorted(t.intersection(NAMES))
        if named:
            most = most & (F.size(F.array_intersect("grams", F.lit(named))) == len(named))
        held = held | ((F.col("family") == k) & most)
    for k, others in VARIANTS.items():
        plain = plain & ((F.col("family") != k) | ~F.arrays_overlap("grams", F.lit(others.split())))
    sure = (F.col("family") != UNKNOWN) & (F.array_max("p") >= least)
    hits = (scored.withColumn("family", family)
            .withColumn("hit", F.when(sure, F.coalesce(held & plain, F.lit(False))).otherwise(F.lit(False)))
            .withColumn("alone", (F.col("first") == F.col("last")) & mentions(F.col("paragraph")))
            .select("doc_id", "of", "first", "last", "paragraph", "family", "hit", "alone", F.array_max("p").alias("p"))
            .unionByName(rows.select("doc_id"), allowMissingColumns=True))
    surest = F.max(F.when(F.col("hit"), F.struct(F.col("p").alias("probability"), F.col("paragraph").alias("notice"))))
    unidentified = F.filter("mentioned", lambda m: ~F.exists("notices", lambda h: (h["of"] == m["of"]) & m["first"].between(h["first"], h["last"])))
    return (hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("family")))).alias("licences"), surest.alias("surest"),
        F.collect_set(F.when(F.col("hit"), F.struct("of", "first", "last"))).alias("notices"),
        F.collect_list(F.when(F.col("alone"), F.struct("of", "first"))).alias("mentioned"))
        .select("doc_id", "licences", "surest.*", F.size(unidentified).cast("long").alias("unidentified")))
