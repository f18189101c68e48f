import pytest

# Rows invented for these tests: nulls, empty and blank texts, copies that differ in white space
# only, a repeated row, a very long text, and columns named like those that results add.
ROWS = [
    (5, "Alpha beta gamma delta epsilon zeta eta theta", "b", "en"),
    (3, "Alpha  beta\tgamma delta epsilon\nzeta eta theta", "a", "en"),
    (3, "Alpha  beta\tgamma delta epsilon\nzeta eta theta", "a", "en"),
    (8, "alpha beta gamma delta epsilon zeta eta theta", None, None),
    (1, None, "a", "de"), (2, "", "b", "fr"), (4, " \n\t ", "a", "de"), (None, "no number here", "c", "en"),
    (6, "one", "c", "es"), (7, "ünï cödé — wörds 数 emoji 😀 and more", "c", "de"),
    (9, " ".join(f"w{i % 977} x{i % 31}" for i in range(40_000)), "b", "en"),
]
EXTRA = {"kept": "text", "group_size": 1, "fp": 2, "node": 3, "size": "s", "part": 0, "copies": 9, "spans": None, "score": 1.5}


@pytest.fixture(scope="session")
def odd_docs(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, lang string")
    return docs.withColumns({k: F.lit(v) if v is not None else F.lit(None).cast("string") for k, v in EXTRA.items()})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
