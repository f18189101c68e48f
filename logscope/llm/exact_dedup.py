"""Exact copies of documents, resolved without gathering a large group in one task.

Copies are combined in three steps, and each compares whole texts: within a map
task (the partial aggregate), within a salted part of a digest, and across the
salts of a digest.  Only digests that hold a large share of all rows are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import single_spaced
from logscope.session import materialize

# A digest is hot when it holds more than a ten-thousandth of all rows (and at
# least HOT_ROWS), so there are never more than 10,000 hot digests to broadcast.
HOT_SHARE = 10_000
HOT_ROWS = 1_000
SALTS = 64


def _content(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    norm = single_spaced(F.col(text))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), norm.alias("norm"),
                       F.sha2(norm.cast("binary"), 256).alias("text_sha256"))


def _salted(rows: DataFrame, hot: DataFrame) -> DataFrame:
    salt = F.when(F.col("is_hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(F.lit(0))
    return (rows.join(F.broadcast(hot), "text_sha256", "left")
            .withColumn("is_hot", F.coalesce("is_hot", F.lit(False))).withColumn("salt", salt.cast("int")))


def resolve_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they agree after each run of ASCII white space is replaced
    by one space; a null text is an empty one.  Returns ``doc_id``, ``keep_id`` (the
    smallest id of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).  Other columns of ``docs`` are not read.  Rows repeated under
    one id count as separate rows of their group and are decided alike; a null id
    never wins over a number, and ``kept`` is false for it unless the whole group has
    none.  An empty table gives an empty result.  Two different texts with one SHA-256
    digest would stop the job instead of being taken for copies.
    """
    content = _content(docs, doc_id, text)
    members = materialize(content.select("doc_id", "text_sha256"), "digests")
    hot_rows = max(HOT_ROWS, members.count() // HOT_SHARE)
    hot = (members.groupBy("text_sha256").count().filter(F.col("count") > hot_rows)
           .select("text_sha256", F.lit(True).alias("is_hot")))

    per_salt = (_salted(content, hot).groupBy("text_sha256", "is_hot", "salt", "norm")
                .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    # A cold group is whole already and passes with its text left behind; a hot one
    # meets the groups of the other salts that hold the same text.
    per_text = (per_salt.groupBy("text_sha256", "is_hot", F.when(F.col("is_hot"), F.col("norm")).alias("hot_norm"),
                                 F.when(~F.col("is_hot"), F.xxhash64("norm")).alias("cold_norm"))
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = (per_text.groupBy("text_sha256")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                   F.first("is_hot").alias("is_hot"), F.count(F.lit(1)).alias("texts")))
    salts = F.when(F.col("is_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("text_sha256"))).cast("long")
    groups = groups.select("text_sha256", F.explode(salts).alias("salt"), "keep_id",
                           F.when(F.col("texts") == 1, F.col("group_size")).otherwise(clash).alias("group_size"))
    kept: Column = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (_salted(members, hot).join(groups, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    The row with the smallest id stays; of rows repeated under that id, one stays.
    """
    key = ["__id", "__digest"]
    kept = (resolve_copies(docs, doc_id, text).filter("kept").distinct()
            .select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")))
    rows = docs.withColumns({"__id": F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63)),
                             "__digest": F.sha2(single_spaced(F.col(text)).cast("binary"), 256)})
    kept = kept.withColumn("__id", F.coalesce("__id", F.lit(-1 << 63)))
    return rows.join(kept, key, "left_semi").dropDuplicates(key).drop(*key)
