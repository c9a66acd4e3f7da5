"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds the places where personal data can be:
at-signs, plus signs, digits, web schemes and words that announce an
identifier.  A small parser then expands each anchor to the full span and checks it.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from martloom.llm.batches import map_texts, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
# In order of precedence where spans start together.
KINDS = (*BASE_KINDS, "url", "account")

SCHEMES = ("http://", "https://", "ftp://")
# Words that announce an account or document number.
CUES = ("account", "acct", "iban", "passport", "ssn", "tax id", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]{1,5})?(?:[/?#][^\s<>\"'|]*)?")
_ACCOUNT = re.compile(r"(?: (?:number|no|nr))?[.:#]{0,2} ?([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ("@", "+", *"0123456789"):
        automaton.add_word(word, (word if word in "@+" else "digit", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        # In any mix of small and capital letters.
        for form in map("".join, itertools.product(*zip(cue, cue.upper(), strict=True))):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, in code points, by start and then kind."""
    found = []
    email_end = dotted_end = grouped_end = url_end = account_end = 0
    for last, (anchor, size) in _anchors().iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= dotted_end:
                dotted_end = (m := _DOTTED.match(text, at)).end()
                parts = m[0].split(".") if m.end() - at > 6 else []
                begin = at
                for k in range(0, len(parts) - 3, 4):
                    four = parts[k : k + 4]
                    end = begin + sum(map(len, four)) + 3
                    if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in four):
                        found.append(("ip", begin, end))
                    begin = end + 1
            if at >= grouped_end:
                grouped_end = (m := _GROUPED.match(text, at)).end()
                if grouped_end - at >= 14:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        found.append(("card", at, grouped_end))
        elif anchor == "@":
            begin = at
            while begin > email_end and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at and (m := _DOMAIN.match(text, at + 1)):
                email_end = m.end()
                found.append(("email", begin, email_end))
        elif anchor == "+":
            if (m := _PHONE.match(text, at)) and 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append(("phone", at, m.end()))
        elif anchor == "scheme":
            if at >= url_end and (m := _URL.match(text, last + 1)):
                url_end = last + 1 + len(m[0].rstrip(".,;:!?)"))
                found.append(("url", at, url_end))
        elif at >= account_end and not text[at - 1 : at].isalnum() and (m := _ACCOUNT.match(text, last + 1)):
            if sum(c.isdigit() for c in m[1]) >= 6:
                account_end = m.end(1)
                found.append(("account", m.start(1), account_end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _spans_of(texts: pa.Array) -> list[pa.Array]:
    spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t)] for t in texts.to_pylist()]
    return [pa.array(spans, pa.list_(_ARROW_SPAN))]


def find_personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start and end (in code points, end exclusive) of all
    personal data in the whole text.  A null or empty text has none; repeated
    rows stay; an input column named ``spans`` is replaced."""
    return map_texts(docs, _spans_of, [StructField("spans", ArrayType(_SPAN))], text, keep)


def joined_spans(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"),
    )
