"""Finding secrets in texts with regular expressions behind a trigram index.

Any text that matches a rule must contain certain character trigrams.  They
are derived from the rule's pattern as a Boolean query: any one of several sets
of trigrams, each needed whole.  An inverted index over the trigrams that the
rules ask for gives the candidates of each rule, and only they are matched.  A
rule whose pattern has no mandatory trigram scans every text.

Patterns are leftmost and non-overlapping per rule; matches whose ``group`` is
shorter than ``least`` are dropped afterwards.  They repeat single characters only,
never groups, so Java matches texts of any length without deep recursion.  Spans count characters (code
points), with the end exclusive.  A null text is empty and has no spans.  Rows
with the same id and text are one document and get the same spans.
"""

from __future__ import annotations

import re._constants as kinds
from itertools import product
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.sources.landing import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    base: bool = False


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18, 0, True),
    Rule("hex", r"[0-9a-f]{16,}", 16, 0, True),  # a run of 16 or more always matches whole
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
)
_MOST_STRINGS = 64
SPANS = "array<struct<start: int, rule: int, end: int, kind: string>>"

# Deriving trigrams -----------------------------------------------------------


def _exact(item: tuple) -> set[str] | None:
    """All strings a pattern item can match, if they are few; else None."""
    kind, value = item
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is kinds.SUBPATTERN:
        return _exact_all(value[-1])
    if kind is kinds.BRANCH:
        parts = [_exact_all(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is kinds.MAX_REPEAT and value[1] == 1:
        inner = _exact_all(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _exact_all(items) -> set[str] | None:
    out = {""}
    for item in items:
        found = _exact(item)
        if found is None or len(out) * len(found) > _MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, found)}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which every match contains at least one whole; [] if none is mandatory."""
    runs, run = [], {""}
    for item in [*parser.parse(pattern), None]:
        found = _exact(item) if item else None
        if found is None or len(run) * len(found) > _MOST_STRINGS:
            runs.append(run)
            run = found or {""}
        else:
            run = {a + b for a, b in product(run, found)}
    queries = []
    for run in [*runs, run]:
        sets = {frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            queries.append([s for s in sets if not any(other < s for other in sets)])
    # One mandatory run is enough for a query: that with the fewest choices, then the most trigrams.
    best = min(queries, key=lambda q: (len(q), -min(map(len, q))), default=[])
    return sorted(best, key=sorted)


# The index ---------------------------------------------------------------------


def _identity() -> list[Column]:
    return [F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark")]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``id``, ``mark``: the documents whose lower-cased text has each trigram."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    # The one-element array makes Spark lower each text once, not once per trigram.
    found = F.transform(F.array(F.lower("text")), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))[0]
    return docs.select(*_identity(), F.explode(found).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id``, ``mark`` and the ``kinds`` of indexed rules that each document may match."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    index = trigram_index(docs, trigrams)

    def holds(query: list[frozenset[str]]) -> Column:
        out = F.lit(False)
        for needed in query:
            out = out | F.forall(F.array(*[F.lit(t) for t in sorted(needed)]), lambda t: F.array_contains("found", t))
        return out

    posted = index.groupBy("id", "mark").agg(F.collect_set("trigram").alias("found"))
    kinds_found = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return posted.select("id", "mark", kinds_found.alias("kinds")).where(F.size("kinds") > 0)


# Matching ------------------------------------------------------------------------


def _matches(rule: Rule, possible: Column) -> Column:
    """An array with, for every match of the rule: the characters since the match before, its length, and its group's."""
    pattern, text = F.lit(rule.pattern), F.col("text")
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    group = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else whole
    rows = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("size"), group.alias("group"))
    return F.when(F.coalesce(possible, F.lit(False)) & text.rlike(rule.pattern), rows)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    ``spans`` is an array of ``start``, ``rule`` (index in ``rules``), ``end``
    and ``kind``, in this order.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    possible = candidates(docs, rules)
    rows = docs.select("doc_id", "text", *_identity())
    same = lambda other: rows["id"].eqNullSafe(other["id"]) & rows["mark"].eqNullSafe(other["mark"])
    checked = rows.join(possible, same(possible), "left").select(rows["id"], rows["mark"], "text", "kinds")
    found = F.array_compact(
        F.array(
            *[
                F.struct(F.lit(k).alias("rule"), _matches(r, F.array_contains("kinds", r.kind) if r.kind in indexed else F.lit(True)).alias("matches"))
                for k, r in enumerate(rules)
            ]
        )
    )
    each = checked.select("id", "mark", F.explode(found).alias("f")).where("f.matches IS NOT NULL").dropDuplicates(["id", "mark", "f"])
    return _with_spans(docs, each, rules)


def _with_spans(docs: DataFrame, each: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    one = each.select("id", "mark", F.col("f.rule").alias("rule"), F.posexplode("f.matches").alias("at", "m"))
    upto = Window.partitionBy("id", "mark", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(upto).cast("int")
    least = F.array(*[F.lit(r.least) for r in rules])
    kinds_of = F.array(*[F.lit(r.kind) for r in rules])
    placed = one.withColumn("end", end).where(F.col("m.group") >= least[F.col("rule")])
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), "rule", "end", kinds_of[F.col("rule")].alias("kind"))
    spans = placed.groupBy("id", "mark").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("own"))
    joined = rows.join(spans, rows["doc_id"].eqNullSafe(spans["id"]) & (rows["own"] == spans["mark"]), "left")
    return joined.select("doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(rule: int) -> Column:
    """How many spans are of the rule."""
    return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the spans of the secrets in every document."""
    base = [k for k, r in enumerate(RULES) if r.base]
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [_count_of(k).alias(f"n_{RULES[k].kind}") for k in base]
    own = _joined(F.filter("spans", lambda s: s["rule"].isin(base)))
    return found.select("doc_id", *counts, F.sha2(own, 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
