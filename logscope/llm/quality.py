"""Quality of documents from their text and from the sites that they come from.

A logistic model reads surface features of the text.  Its evidence is combined with the
quality of the document's site and of the section of the site, each an empirical Bayes
estimate: a site with few documents stays close to the rate of all sites, a section close to
its site's, the more so the less groups of that level differ.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import single_spaced, word_count
from logscope.session import materialize

# The most labelled documents that the text model is fitted on (a hash order picks them).
FIT_ROWS = 20_000
FEATURES = ["symbols", "capitals", "shouts", "new_sentences", "new_words", "word_length", "log_words"]
KEEP = 0.5


def text_features(text: Column) -> list[Column]:
    """Shares of symbols, capitals and exclamation marks, of sentences and words that are not
    repeated (A-Z as a-z), mean word length and the logarithm of the word count."""
    def share(chars: str) -> Column:
        return 1 - F.length(F.translate(text, chars, "")) / F.greatest(F.length(text), F.lit(1))
    sentences, words = F.split(text, r"[.\n]+\s*"), F.split(single_spaced(F.translate(text, ascii_uppercase, ascii_lowercase)), " ")
    n = F.greatest(word_count(text), F.lit(1))
    values = [share("%$&*#|<>{}=_~^"), share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share("!"),
              F.size(F.array_distinct(sentences)) / F.size(sentences), F.size(F.array_distinct(words)) / F.size(words),
              F.least(F.length(text) / n, F.lit(20.0)), F.log(n + 1)]
    return [v.cast("double").alias(name) for name, v in zip(FEATURES, values)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Weights and intercept for unscaled features and their squares' sum, by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, keep = np.zeros(z.shape[1]), np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + keep, z.T @ (y - p) - keep @ w)
    return w[:-1] / scale, float(w[-1] - (w[:-1] / scale) @ mean)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: str) -> float:
    """How many documents a group's prior weighs, from how much the groups' rates differ beyond
    chance (method of moments)."""
    r = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
                   F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(prior)) ** 2).alias("between"),
                   F.sum(F.col("n") * F.col(prior) * (1 - F.col(prior))).alias("within")).first()
    if not r.n or not r.within:
        return 1.0
    chance = r.within / r.n
    spread = (r.between - r.k * chance) / r.n
    return float(min(1e6, max(1.0, chance / spread - 1))) if spread > 0 else 1e6


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                  site: str = "source", section: str = "lang", label: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out``, the text's own ``evidence`` (log-odds of good quality), the estimated
    ``site_rate`` and ``section_rate``, the combined ``score`` (0 to 1) and ``kept`` (from 0.5).

    ``labels`` holds ids and labels (1: good); those of documents for which ``held_out`` is true are
    not used.  Documents without a usable label count in their groups with the probability that
    their text gives.  A null site or section is a group of its own; null texts count as
    empty; repeated rows are scored each; without labels of both classes the text gives no
    evidence.  Other columns are not read; no rows give none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    own = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"),
                                  F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"),
                                  *text_features(content)), "features")
    marks = (labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("double").alias("y"))
             .groupBy("doc_id").agg(F.max("y").alias("y")))
    rows = own.join(marks, "doc_id", "left").withColumn("y", F.when(~F.col("held_out"), F.col("y")))
    sample = rows.filter("y is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).select("y", *FEATURES).toPandas()
    mixed = sample["y"].nunique() > 1
    weights, start = fit_logistic(sample[FEATURES].to_numpy(), sample["y"].to_numpy()) if mixed else (np.zeros(len(FEATURES)), 0.0)
    evidence = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights)), F.lit(start))
    rows = (rows.withColumn("evidence", evidence)
            .withColumn("good", F.coalesce("y", 1 / (1 + F.exp(-F.col("evidence")))))
            .select("doc_id", "held_out", "site", "section", "evidence", "good"))

    sections = materialize(rows.groupBy("site", "section").agg(F.sum("good").alias("good"), F.count(F.lit(1)).cast("double").alias("n")), "sections")
    overall = sections.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("all", F.lit(overall))
    weight = _strength(sites, "all")
    sites = sites.select(F.col("site").alias("of_site"), ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("site_rate"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("site")
    weight = _strength(sections, "site_rate")
    rates = materialize(sections.select("of_site", F.col("section").alias("of_section"), "site_rate",
                                        ((F.col("good") + weight * F.col("site_rate")) / (F.col("n") + weight)).alias("section_rate")), "rates")
    same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("section_rate")) - _logit(F.lit(overall)))))
    return (rows.join(rates, same).withColumn("score", score)
            .select("doc_id", "held_out", "evidence", "site_rate", "section_rate", "score", (F.col("score") >= KEEP).alias("kept")))
