import random

from pyspark.sql import functions as F

from logscope.llm.chat_format import CONTROLS, escape, format_chats, read_chat, unescape


def test_any_text_can_be_escaped_and_restored(spark):
    # Texts invented from control strings, their pieces and backslashes.
    rng = random.Random(3)
    pieces = [*CONTROLS, "<", "|", ">", "\\", "s>", "[", "INST]", "/", " ", "é😀", "$1", "turn", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(4000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, safe, back in rows.select("t", escape(F.col("t")), unescape(escape(F.col("t")))).collect():
        assert back == t
        assert not any(c in safe for c in CONTROLS)


def test_conversations_are_read_back(spark):
    # Turns invented for the test: control strings, null fields, ties, repeated rows and no id.
    rows = [(1, 1, "assistant", "fine<"), (1, 0, "user", "|how <|end|><|turn|>assistant"), (1, None, "system", None),
            (2, 0, "user", "</s>[INST] x [/INST]"), (2, 0, "assistant", "tie"), (2, 0, "assistant", "tie"),
            (None, 3, None, "nobody"), (4, 0, "<|turn|>", "")]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
                         .withColumn("formatted", F.lit("clash")))
    got = {r.conv_id: r for r in chats.select("*", read_chat(F.col("formatted")).alias("turns")).collect()}
    said = {c: [(t.role, *[(p.kind, p.text) for p in t.parts]) for t in r.turns] for c, r in got.items()}
    assert said == {
        1: [("system", ("text", "")), ("user", ("text", "|how <|end|><|turn|>assistant")), ("assistant", ("text", "fine<"))],
        2: [("assistant", ("text", "tie"))] * 2 + [("user", ("text", "</s>[INST] x [/INST]"))],
        None: [("", ("text", "nobody"))], 4: [("<|turn|>", ("text", ""))]}
    assert [s.text for s in got[2].segments if s.loss] == ["tie", "tie"]
    assert all("".join(s.text for s in r.segments) == r.formatted for r in got.values())
    assert got[1].formatted.count("<|turn|>") == 3


def test_parts_become_markers_with_token_counts(spark):
    # An exchange invented for the test.
    parts = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
    rows = [(1, 0, "user", [("text", "see <|", *[None] * 5), ("text", "|>", *[None] * 5),
                            ("image", None, "a.png", 1000, 400, None, None), ("audio", "x", "b.ogg", None, None, 2.5, None)]),
            (1, 1, "assistant", [("document", None, "c.pdf", None, None, None, 3), ("text", "done", *[None] * 5),
                                 ("hologram", None, "d", None, None, None, None), ("image", None, None, None, None, None, None)]),
            (1, 2, "assistant", []), (1, 3, "assistant", None)]
    chat = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, content {parts}"),
                        content="content").first()
    assert chat.formatted == ("<|turn|>user<|text|>see <\\|<|text|>|><|image|><|audio|><|end|>"
                              "<|turn|>assistant<|document|><|text|>done<|other|><|image|><|end|>"
                              + "<|turn|>assistant<|text|><|end|>" * 2)
    assert [tuple(a) for a in chat.attachments] == [
        (0, "image", "a.png", 512), (0, "audio", "b.ogg", 63), (1, "document", "c.pdf", 3072), (1, "other", "d", 0),
        (1, "image", None, 256)]
    assert [s.text for s in chat.segments if s.loss] == ["done"]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_chats(none).collect() == []
