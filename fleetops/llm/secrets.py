"""Finding credentials in documents through a trigram index.

A text can match a rule only if it holds the trigrams that every match must
contain.  Those trigrams follow from the rule's pattern; an inverted index of
them gives each rule its candidates, and only candidates are searched with the
pattern itself.  Rules whose matches share no trigram search every text.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.functions.tokens import let
from fleetops.session import work_path
from fleetops.sinks.tables import write_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Common credential formats; the first three are the general ones.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

# One clause is a choice of trigram sets; a text must satisfy every clause.
Clauses = list[list[frozenset[str]]]
MOST_STRINGS = 64


def trigram_query(pattern: str) -> Clauses:
    """What every match of ``pattern`` contains, in lower case.

    The result is a conjunction of clauses; each clause lists alternative sets
    of trigrams, one of which a matching text holds completely.  An empty
    result says nothing about the text.
    """
    clauses: Clauses = []

    def close(strings: set[str]) -> set[str]:
        """End the literal stretches seen so far; short ones prove nothing."""
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            # A choice that holds all of another one adds nothing.
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
        return {""}

    def literals(items) -> set[str] | None:
        """All strings that a part of the pattern can stand for, if they are few."""
        strings = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                more = literals(value[3])
            elif kind is op.BRANCH:
                each = [literals(x) for x in value[1]]
                more = None if None in each else set().union(*each)
            elif kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 3:
                one = literals(value[2])
                more = None if one is None else {"".join(p) for n in range(value[0], value[1] + 1)
                                                 for p in itertools.product(one, repeat=n)}
            else:
                more = None
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    strings = {""}
    for item in patterns.parse(pattern):
        more = literals([item])
        if more is None:
            strings = close(strings)
        elif len(strings) * len(more) > MOST_STRINGS:
            close(strings)
            strings = more
        else:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return clauses


BLOCK = 64  # matches of one text that are gathered at a time


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Inverted index: one row ``(trigram, id)`` per listed trigram in a text."""
    listed = F.array(*[F.lit(t) for t in trigrams]).cast("array<string>")
    # The one-element array binds the lower-case text, so it is made once per row.
    held = F.flatten(F.transform(F.array(F.lower(F.col(text_col))),
                                 lambda low: F.filter(listed, lambda t: F.contains(low, t))))
    return docs.select(F.col(id_col).alias("id"), F.explode(held).alias("trigram"))


def rule_candidates(postings: DataFrame, rules: tuple[SecretRule, ...], trigrams: list[str]) -> DataFrame:
    """``(id, rules)``: the rules whose trigram query a text satisfies.

    Posting lists are intersected as bit sets: a text's trigrams fold into one
    number per 63 trigrams, and a query tests its bits.
    """
    place = {t: divmod(i, 63) for i, t in enumerate(trigrams)}
    bit = F.create_map(*[F.lit(x) for t, (w, b) in place.items() for x in (t, 1 << b)])
    word = F.create_map(*[F.lit(x) for t, (w, b) in place.items() for x in (t, w)])
    words = range((len(trigrams) + 62) // 63)
    sets = postings.select("id", bit[F.col("trigram")].alias("bit"), word[F.col("trigram")].alias("word")) \
        .groupBy("id").agg(*[F.bit_or(F.when(F.col("word") == w, F.col("bit")).otherwise(F.lit(0)))
                             .alias(f"word{w}") for w in words])

    def holds(some: frozenset[str]) -> Column:
        masks = {w: sum(1 << b for v, b in map(place.get, some) if v == w) for w in words}
        return reduce(Column.__and__, [F.col(f"word{w}").bitwiseAND(F.lit(m)) == F.lit(m)
                                       for w, m in masks.items() if m])

    met = [F.when(reduce(Column.__and__, [reduce(Column.__or__, map(holds, clause)) for clause in query]),
                  F.lit(rule.kind)) for rule in rules if (query := trigram_query(rule.pattern))]
    return sets.select("id", F.array_compact(F.array(*met)).alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """Leftmost matches that do not overlap, as (start, end, kind), in code points.

    Spans are gathered in blocks: adding to one long array copies it each time.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.arrays_zip(whole.alias("m"), measured.alias("g")),
                       F.split(text, rule.pattern, -1), lambda m, gap: F.struct(
        F.length(gap).alias("gap"), F.length(m["m"]).alias("match"), F.length(m["g"]).alias("group")))
    kind = "array<struct<start:int,end:int,kind:string>>"

    def nothing(of: str) -> Column:
        return F.coalesce(F.lit(None).cast(of), F.array().cast(of))

    def walk(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        span = F.struct(begin.alias("start"), (begin + x["match"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((begin + x["match"]).alias("at"),
                        F.when(x["group"] >= rule.least, F.concat(seen["spans"], F.array(span)))
                        .otherwise(seen["spans"]).alias("spans"))

    def block(seen: Column, steps: Column) -> Column:
        start = F.struct(seen["at"].alias("at"), nothing(kind).alias("spans"))
        return let(F.aggregate(steps, start, walk), lambda done: F.struct(
            done["at"].alias("at"), F.concat(seen["blocks"], F.array(done["spans"])).alias("blocks")))

    blocks = let(F.filter(steps, lambda x: x["match"].isNotNull()), lambda s: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(s) / BLOCK).cast("int")), lambda b: F.slice(s, b * BLOCK + 1, F.lit(BLOCK))))
    start = F.struct(F.lit(0).alias("at"), nothing(f"array<{kind}>").alias("blocks"))
    return F.flatten(F.aggregate(blocks, start, block, lambda s: s["blocks"]))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every row's secrets: ``spans``, an array of (start, end, kind) structs.

    Spans are ordered by start, then as the rules are listed.  Null and empty
    texts have none.  Rows that repeat an id are searched separately; a row
    without an id is searched too.  Other columns are ignored.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for clause in q for some in clause for t in some})
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if trigrams:
        postings = write_table(trigram_postings(rows, trigrams, "id"), work_path(docs.sparkSession, "trigrams"))
        rows = rows.join(rule_candidates(postings, rules, trigrams), "id", "left")
    else:
        rows = rows.withColumn("rules", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def spans(rule: SecretRule) -> Column:
        likely = F.col("text").rlike(rule.pattern)
        if queries[rule.kind]:
            # Rows without an id have no postings.
            likely = (F.col("id").isNull() | F.array_contains(F.coalesce("rules", F.array().cast("array<string>")),
                                                              rule.kind)) & likely
        return F.when(likely, rule_spans(F.col("text"), rule)).otherwise(none)

    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    found = F.array_sort(F.transform(F.concat(*[spans(r) for r in rules]), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return rows.select(F.col("id").alias(id_col), F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))
