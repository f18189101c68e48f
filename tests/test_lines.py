"""Line grammar cases: each case changes one thing in a known-good line."""

from logscope.operators.parse import classify_lines, parse_access_logs, rejected_lines

# An invented request.
BASE = '203.0.113.77 - - [03/Sep/2024:21:47:06 +0100] "DELETE /carts/8 HTTP/2.0" 404 917 "-" "till/3.2" 318'

# (changed line, accepted?, expected overrides of parsed fields)
CASES = [
    (BASE, True, {}),
    (BASE.replace(" 318", " slow"), False, {}),
    (BASE.replace('"DELETE', '"HEAD'), False, {}),
    (BASE.replace("+0100", "-0700"), False, {}),
    (BASE.replace("/carts/8", "/carts.html"), False, {}),
    (BASE.replace("/carts/8", "/carts?x=1"), False, {}),
    (BASE.replace("/carts/8 ", ""), False, {}),
    (BASE.replace(" HTTP/2.0", "HTTP/2.0"), False, {}),
    (BASE.replace("/carts/8", "carts/8"), True, {"endpoint": "carts/8"}),
    (BASE.replace('"-"', '"https://example.com"'), False, {}),
    (BASE.replace('"-"', '"http://example.com/x"'), True, {"referrer": "http://example.com/x"}),
    (BASE.replace('"-"', '"http://example.com:80/"'), False, {}),
    (BASE.replace('"-"', '""'), False, {}),
    (BASE.replace(" 917 ", " - "), False, {}),
    (BASE.replace("- - [", "- bob ["), False, {}),
    (BASE.replace("203.0.113.77", "::1"), False, {}),
    (BASE.replace("203.0.113.77", "999.999.999.999"), True, {"ipAddress": "999.999.999.999"}),
    (BASE.replace(" 318", " 318.9ms"), True, {"responseTime": 318}),
    (BASE + ' "x"', False, {}),
    (BASE.replace('"till/3.2"', '"till/3.2" "x"'), True, {"userAgent": "till/3.2x"}),
    (BASE.replace('"-" "till', '"-"  "till'), True, {"userAgent": "  till/3.2"}),
    (BASE.replace("404 917", "404917"), True, {"status": 404, "bytes": 917}),
    (BASE.replace("Sep", "Foo"), True, {"dateTime": "03/Foo/2024:21:47:06 +0100"}),
    (BASE.replace(" 917 ", " 2147483648 "), False, {}),
    (BASE.replace('"till/3.2"', '""'), True, {"userAgent": ""}),
    ("", False, {}),
    ("   ", False, {}),
    (BASE + "\r", True, {}),
    ("  " + BASE, True, {}),
    (BASE.replace("till/3.2", "agent ünïcødé 🚀"), True, {"userAgent": "agent ünïcødé 🚀"}),
]

EXPECTED_BASE = {"ipAddress": "203.0.113.77", "dateTime": "03/Sep/2024:21:47:06 +0100", "request": "DELETE",
                 "endpoint": "/carts/8", "protocol": "HTTP/2.0", "status": 404, "bytes": 917, "referrer": "-",
                 "userAgent": "till/3.2", "responseTime": 318}


def _lines(spark, values):
    return spark.createDataFrame([("f.log", i + 1, v) for i, v in enumerate(values)],
                                 "file string, line_no long, value string")


def test_each_case(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    parsed = {r["line_no"]: r.asDict() for r in parse_access_logs(lines).collect()}
    for i, (line, ok, overrides) in enumerate(CASES, start=1):
        assert (i in parsed) == ok, f"case {i - 1}: {line!r}"
        if ok:
            want = dict(EXPECTED_BASE, **overrides)
            got = {k: parsed[i][k] for k in want}
            assert got == want, f"case {i - 1}"


def test_overflow_reason(spark):
    lines = _lines(spark, [BASE.replace(" 318", " 99999999999"), BASE.replace(" 318", " x"),
                           BASE.replace(" 917 ", " 2147483648 ")])
    reasons = {r["line_no"]: r["reason"] for r in rejected_lines(lines).collect()}
    assert reasons == {1: "overflow", 2: "format", 3: "overflow"}


def test_parsed_and_rejected_hold_every_line_once(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    def keys(df):
        return sorted((r[0], r[1]) for r in df.select("file", "line_no").collect())

    both = keys(parse_access_logs(lines)) + keys(rejected_lines(lines))
    assert sorted(both) == keys(lines)


def test_identical_lines_are_separate_requests(spark):
    lines = _lines(spark, [BASE, BASE, BASE])
    assert parse_access_logs(lines).count() == 3


def test_rejected_value_kept_exactly(spark):
    raw = "  junk \x01\x7f line\r"
    out = rejected_lines(_lines(spark, [raw])).collect()
    assert out[0]["value"] == raw


def test_classification_is_one_pass_without_shuffle(spark):
    plan = classify_lines(_lines(spark, [BASE]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
