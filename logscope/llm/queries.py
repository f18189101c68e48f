"""The operations over landed tables: each function takes a session and the tables' folder.

Those whose name ends in ``_digests`` take the tables themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import exact_dedup, lm_score, mixing, packing, simhash
from logscope.llm.chat_format import format_chats, read_chat, unescape
from logscope.llm.licences import scan_licences
from logscope.llm.personal_data import find_personal_data
from logscope.llm.periodic_runs import periodic_runs
from logscope.llm.prefix_trie import prefix_trie
from logscope.llm.quality import score_quality
from logscope.llm.text import remainder_of_id
from logscope.llm.toxicity import score_toxicity
from logscope.llm.vector_links import link_vectors
from logscope.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.resolve_copies(documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints over three-word shingles and groups within three differing bits."""
    return simhash.near_copies(documents(spark, data_dir), shingle=3, distance=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all sources with half as many words again as the documents hold."""
    mix = mixing.mix_sources(documents(spark, data_dir), weights=(3, 1, 2), share=1.5, repeats=2)
    return mix.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"),
                      F.col("targets")[0].alias("target"), "taken", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack(documents(spark, data_dir), TOKENIZER, length=2048)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    return lm_score.score_texts(documents(spark, data_dir), remainder_of_id(F.col("doc_id"), 5) == 1)


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), cosine=0.9)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = ["email", "ip", "card", "phone"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of them."""
    return score_toxicity(documents(spark, data_dir), labels(spark, data_dir), remainder_of_id(F.col("doc_id"), 3) == 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as site and its language as section."""
    return score_quality(documents(spark, data_dir), labels(spark, data_dir), remainder_of_id(F.col("doc_id"), 3) == 1)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(documents(spark, data_dir))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from the formatted text and its loss mask."""
    def said(turn: Column) -> Column:
        texts = F.array_join(F.filter(turn["parts"], lambda p: p["kind"] == "text")["text"], "")
        return F.concat(turn["role"], F.lit("\n"), texts, F.lit("\n"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    chats = format_chats(turns).select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                                       read_chat(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        sha256(F.array_join(F.transform("turns", said), "")).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), sha256(F.col("learned")).alias("loss_sha256"),
                        "formatted_chars")


def _digests_of_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's members from rows sorted by node and member.

    SHA-256 takes its bytes in order, so a node's members pass through one task; it holds only a batch of them.
    """
    def row(key: tuple) -> pd.DataFrame:
        return pd.DataFrame([(*key, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])
    held = None
    for frame in frames:
        done = []
        for key, members in frame.groupby(["conv_id", "depth"], sort=False)["member"]:
            joined = ",".join(map(str, members)).encode()
            if key == held:
                digest.update(b"," + joined)
                continue
            if held is not None:
                done.append(row(held))
            held, digest = key, hashlib.sha256(joined)
        if done:
            yield pd.concat(done)
    if held is not None:
        yield row(held)


def trie_digests(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The trie of conversations, with a digest of the ids of those that end at each node."""
    nodes, ends = prefix_trie(turns, branches)
    node = ["conv_id", "depth"]
    digests = (ends.repartition(*node).sortWithinPartitions(*node, "member")
               .mapInPandas(_digests_of_lists, "conv_id long, depth long, ends_sha256 string"))
    return nodes.join(digests, node, "left").select(
        *node, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", sha256(F.lit(""))).alias("ends_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The run of most periods in each document, and digests of all runs and of the text without repetitions."""
    def compare(a: Column, b: Column) -> Column:
        # More periods first: a.length / a.period against b.length / b.period without division.
        more = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(order).cast("int")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.get(F.array_sort("runs", compare), F.lit(0))
    return (periodic_runs(docs).withColumn("top", top)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
                    sha256(F.array_join(lines, "")).alias("runs_sha256"), sha256(F.col("collapsed")).alias("collapsed_sha256")))
