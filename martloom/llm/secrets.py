"""Secret scanning through a trigram index, in DataFrame operations only.

From each rule's regular expression follow trigrams that every match must hold.  An
index over those trigrams names the texts that can match at all; only they are
verified with the expression.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as code
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.arrays import bind, running_sums
from martloom.llm.batches import read_table, without


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    # A match counts only if this group has so many characters.
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Public token formats of common services.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# A query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple
_MANY = 64


def _all(parts: Sequence[Query]) -> Query:
    parts = sorted({p for p in parts if p is not True}, key=str)
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any(parts: Sequence[Query]) -> Query:
    if True in parts:
        return True
    # A way that asks for more than another way adds nothing.
    asks = {p: set(p[1]) if p[0] == "and" else {p} for p in parts}
    least = sorted((p for p in asks if not any(asks[q] < asks[p] for q in asks)), key=str)
    return ("or", tuple(least)) if len(least) > 1 else least[0]


def _holding(strings: set[str]) -> Query:
    """Trigrams of a text that holds one of the strings."""
    return _any([_all([s[k : k + 3] for k in range(len(s) - 2)]) for s in strings])


def _read(items) -> tuple[set[str] | None, Query]:
    """All strings that a parsed expression matches, if they are few, and its query."""
    strings, conditions, whole = {""}, [], True
    for op, value in items:
        exact, query = None, True
        if op is code.LITERAL:
            exact = {chr(value).lower()}
        elif op is code.IN and all(o is code.LITERAL for o, _ in value):
            exact = {chr(v).lower() for _, v in value}
        elif op is code.SUBPATTERN:
            exact, query = _read(value[3])
        elif op is code.BRANCH:
            ways = [_read(way) for way in value[1]]
            exact = set().union(*[w[0] for w in ways]) if all(w[0] for w in ways) else None
            query = _any([_holding(w[0]) if w[0] else w[1] for w in ways])
        elif op in (code.MAX_REPEAT, code.MIN_REPEAT):
            least, most, inner = value
            exact, query = _read(inner)
            if exact and most == 1:
                exact = exact | {""}
            elif exact and least == most and len(exact) ** least <= _MANY:
                exact = {"".join(p) for p in product(exact, repeat=least)}
            else:
                exact, query = None, (_holding(exact) if exact else query) if least else True
        if exact and len(exact) * len(strings) <= _MANY:
            strings = {a + b for a in strings for b in exact}
            continue
        conditions += [_holding(strings), query]
        strings, whole = exact or {""}, False
    return (strings, True) if whole else (None, _all([*conditions, _holding(strings)]))


def trigram_query(pattern: str) -> Query:
    """What the lower-case trigrams of a text must satisfy for the pattern to match."""
    strings, query = _read(_parser.parse(pattern))
    return _holding(strings) if strings else query


def trigrams_in(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set() if query is True else set().union(*map(trigrams_in, query[1]))


def _satisfied(query: Query, held: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(held, query)
    return reduce(Column.__and__ if query[0] == "and" else Column.__or__, [_satisfied(q, held) for q in query[1]])


def build_index(docs: DataFrame, trigrams: Sequence[str], text: str = "text") -> DataFrame:
    """Postings (trigram, text_hash) of the given trigrams over all texts."""
    wanted = F.array(*map(F.lit, sorted(trigrams)))
    held = F.flatten(F.transform(F.array(F.lower(docs[f"`{text}`"])), lambda low: F.filter(wanted, lambda g: F.contains(low, g))))
    return docs.select(F.xxhash64(docs[f"`{text}`"]).alias("text_hash"), F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect the postings: (text_hash, rules) of the texts that can match a rule."""
    held = index.groupBy("text_hash").agg(F.collect_set("trigram").alias("held"))
    rules = F.array_compact(F.array(*[F.when(_satisfied(q, F.col("held")), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("text_hash", rules.alias("rules")).where(F.size("rules") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of all leftmost matches: the lengths of what lies between them, and their own, add up to places."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sizes = F.transform(matches, F.length)
    parts = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length) if rule.group else sizes
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    # One gap more than there are matches: what follows the last.
    steps = F.filter(F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), parts.alias("part")), lambda s: s["size"].isNotNull())

    def place(steps: Column) -> Column:
        ends = running_sums(F.transform(steps, lambda s: s["gap"] + s["size"]))
        return F.zip_with(
            steps,
            ends,
            lambda s, end: F.struct((end - s["size"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"), s["part"].alias("part")),
        )

    return F.filter(bind(steps, place), lambda s: s["part"] >= rule.least)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add ``spans``: start, kind and end (in code points, end exclusive) of all
    secrets in the whole text, by start and then rule.

    A null or empty text has none; repeated rows stay; an input column named
    ``spans`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {k: q for k, q in queries.items() if q is not True}
    # Plain names inside, so that any column name may come along.
    kept = without(docs, ["spans"]).columns
    rows = docs.select(*[docs[f"`{c}`"].alias(f"c{n}") for n, c in enumerate(kept)], docs[f"`{text}`"].alias("body"), F.xxhash64(docs[f"`{text}`"]).alias("hash"))
    body = F.coalesce("body", F.lit(""))
    if indexed:
        index = build_index(docs, sorted(set().union(*map(trigrams_in, indexed.values()))), text)
        rows = rows.join(candidates(index, indexed), F.col("hash") == F.col("text_hash"), "left")
    else:
        rows = rows.withColumn("rules", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,part:int>>")
    each = []
    for order, rule in enumerate(rules):
        possible = F.array_contains("rules", rule.kind) if rule.kind in indexed else F.rlike(body, F.lit(rule.pattern))
        each.append(F.when(possible, _spans(body, rule, order)).otherwise(none))
    slim = F.transform(F.array_sort(F.concat(*each)), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return rows.select(*[F.col(f"c{n}").alias(c) for n, c in enumerate(kept)], slim.alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans")
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[_count(k).alias(f"n_{k}") for k in kinds], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
