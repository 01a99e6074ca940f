"""Personal data in texts, found from anchors and expanded by local parsers.

One Aho-Corasick pass finds at-signs, plus signs, digits, schemes and the cues
of credentials. From each anchor a small parser walks to the boundaries of the
value and validates it (octets, Luhn digits, digit counts), so text without
anchors costs only the automaton's pass.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Kinds in the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret")

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
ACCOUNT = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: User and password between a scheme and a host.
LOGIN = re.compile(r"[A-Za-z0-9._%+~-]+:[^\s@/:]+(?=@)")
#: Values after a credential cue: at least eight characters of a key alphabet.
ASSIGNED = re.compile(r"\s*[=:]\s*[\"']?([A-Za-z0-9_+/-]{8,})")
CLOUD_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
CUES = ("password", "passwd", "token", "api_key", "secret")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for anchor, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("AKIA", "cloud"), *((cue, "cue") for cue in CUES)):
        found.add_word(anchor, kind)
    found.make_automaton()
    return found


ANCHORS = _automaton()


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of an account number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every span, in code points, by start and then kind.

    Spans of one kind never overlap; a candidate that fails its validation is
    consumed like a match. Null and empty texts have none.
    """
    spans: list[tuple[int, str, int]] = []
    if not text:
        return spans
    after = dict.fromkeys((*KINDS, "at"), 0)
    for last, anchor in ANCHORS.iter(text):
        if anchor == "digit":
            if last >= after["ip"]:
                if match := ADDRESS.match(text, last):
                    if all(map(_octet, match[0].split("."))):
                        spans.append((last, "ip", match.end()))
                    after["ip"] = match.end()
                else:
                    after["ip"] = DIGITS.match(text, last).end()
            if last >= after["card"]:
                after["card"] = last + 1
                if match := ACCOUNT.match(text, last):
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((last, "card", match.end()))
                    after["card"] = match.end()
        elif anchor == "at":
            # The name can't reach past the last match or at-sign.
            before = text[max(after["email"], after["at"]):last]
            start = last - len(before) + len(before.rstrip(LOCAL_CHARS))
            after["at"] = last + 1
            if start < last and (match := DOMAIN.match(text, last + 1)):
                spans.append((start, "email", match.end()))
                after["email"] = match.end()
        elif anchor == "plus":
            if last >= after["phone"] and (match := DIALLED.match(text, last)):
                if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                    spans.append((last, "phone", match.end()))
                after["phone"] = match.end()
        elif anchor == "scheme":
            if match := LOGIN.match(text, last + 1):
                spans.append((match.start(), "login", match.end()))
        elif last >= after["secret"]:
            match = CLOUD_KEY.match(text, last - 3) if anchor == "cloud" else ASSIGNED.match(text, last + 1)
            if match:
                start, end = match.span(match.lastindex or 0)
                spans.append((start, "secret", end))
                after["secret"] = end
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def masked(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each run of overlapping spans replaced by its first kind, as in ``<email>``."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@F.pandas_udf(StringType())
def _spans_text(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: ",".join(f"{kind}:{start}:{end}" for start, kind, end in find_spans(t)))


@F.pandas_udf(StringType())
def mask(texts: pd.Series) -> pd.Series:
    """Column of texts with their personal data replaced (null stays null)."""
    return texts.map(lambda t: t if not t else masked(t, find_spans(t)))


def spans(text: Column) -> Column:
    """Array of (kind, start, end) for a text column; empty for null and empty texts."""
    listed = F.filter(F.split(_spans_text(text), ","), lambda s: s != "")
    parts = F.transform(listed, lambda s: F.split(s, ":"))
    return F.transform(parts, lambda p: F.struct(p[0].alias("kind"), p[1].cast("int").alias("start"), p[2].cast("int").alias("end")))


def with_spans(df: DataFrame, text: str = "text", into: str = "pii_spans") -> DataFrame:
    """``df`` with the spans of its text column; all rows and columns stay."""
    return df.withColumn(into, spans(F.col(text)))
