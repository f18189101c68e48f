"""Personal data in texts, found with SQL functions alone.

Regular expressions propose spans, checksums and value ranges confirm them, and words nearby
adjust a span's score.  Patterns never go back over a run of characters, so a very long text
takes time in proportion to its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_byte(number: Column) -> Column:
    """Whether the digits, leading zeros aside, are 255 at most; texts of equal length compare like numbers."""
    plain = F.ltrim(number, F.lit("0"))
    return (F.length(plain) < 3) | ((F.length(plain) == 3) & (plain <= "255"))


def luhn(number: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, double).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (IBAN) passes its check: with the first four characters moved
    to the end and letters read as 10 to 35, the remainder by 97 is 1."""
    plain = F.upper(F.regexp_replace(account, " ", ""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: a text must hold ``hint`` to be searched, ``check`` confirms a
    match, ``score`` is its score without and ``words`` raise it when they stand before it.
    A kind with ``least`` above its score is reported only near such words."""

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column] | None
    words: str
    score: float = 0.8
    least: float = 0.0


MAIL = "A-Za-z0-9._%+-"
# Countries by the length of their account numbers (IBAN), which tells where a number ends.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
# Numbers of other countries end where capital letters and digits do.
ACCOUNT = "|".join([*(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, c in ACCOUNTS.items()),
                    r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"])
# A match starts where a run of its characters starts, or where the last match ended.
KINDS = [
    Kind("email", rf"(?:(?<![{MAIL}])|\G)[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", None, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
         lambda m: F.forall(F.split(m, r"\."), _is_byte),
         "address|host|server|ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}",
         lambda m: F.length(_digits(m)).between(13, 19) & luhn(_digits(m)), "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15),
         "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNT})", "[A-Z]{2}[0-9]{2}",
         lambda m: mod97(m), "iban|account|bank", 0.9),
    Kind("local_phone", r"(?<![0-9+().-])\(?[0-9]{2,4}+[)\x20./-]{1,2}[0-9]{3,4}+[\x20.-]?[0-9]{3,4}+(?![.-]?[0-9])",
         "(?i)phone|call|tel|mobile|fax", None, "phone|call|tel|mobile|fax", 0.3, 0.5),
]
BEFORE = 40


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches as an array of (kind, start, end, score).

    The text between matches and the matches take turns, so their lengths give the places.
    """
    pattern = F.lit(kind.pattern)
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, kind.pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(so_far: Column, i: Column) -> Column:
        last = F.when(F.size(so_far) > 0, F.element_at(so_far, -1)["end"]).otherwise(0)
        start = last + F.length(F.get(between, i))
        item = F.get(found, i)
        return F.concat(so_far, F.array(F.struct(start.cast("int").alias("start"), (start + F.length(item)).cast("int").alias("end"),
                                                 item.alias("found"))))
    placed = F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), empty, place)).otherwise(empty)
    if kind.check:
        placed = F.filter(placed, lambda m: kind.check(m["found"]))

    def scored(m: Column) -> Column:
        at = F.greatest(m["start"] - BEFORE, F.lit(0))
        near = F.substring(text, at + 1, m["start"] - at).rlike(rf"(?i)\b(?:{kind.words})")
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        F.when(near, F.lit((1 + kind.score) / 2)).otherwise(kind.score).alias("score"))
    return F.filter(F.transform(placed, scored), lambda m: m["score"] >= kind.least)


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", kinds: list[Kind] | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data, in order of the kinds and then of place.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``score``.
    Null and empty texts have no spans; repeated rows are searched each; other columns are not
    read; no rows give none.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast(SPANS)
    # Only a text that can hold a kind is searched for it.
    found = [F.when(F.col("text").rlike(k.hint), _spans(F.col("text"), k)).otherwise(none) for k in kinds or KINDS]
    return rows.select("doc_id", F.concat(*found).alias("spans"))
