"""Find secrets in texts with a trigram index, in Spark SQL expressions only.

For each rule, trigrams that every match must contain are read off its
pattern. An inverted index lists the texts of each such trigram; a rule's
candidates are the texts in the lists of all trigrams of one of its
alternatives, and only they are searched with the pattern. A rule without
mandatory trigrams searches every text. Texts are known by a hash in the
index; a clash only means one more text to search.
"""

from __future__ import annotations

from itertools import product
from re import _constants as node, _parser as pattern_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.skew import maybe_broadcast
from linkrank.session import work_dir


class Rule(NamedTuple):
    """A pattern in the syntax that Java and Python share.

    Matches whose ``group`` has fewer than ``least`` characters are dropped.
    The group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Of 24 at least at once: shorter runs would be dropped one by one, and texts are full of them.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]
SPAN = "array<struct<start:int,kind_order:int,kind:string,stop:int>>"
_MOST_STRINGS = 32
Alternatives = frozenset[frozenset[str]]
_ANY: Alternatives = frozenset([frozenset()])


def _strings(op, value) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    if op is node.LITERAL:
        return {chr(value)}
    if op is node.SUBPATTERN:
        return _joined_strings(value[-1])
    if op is node.BRANCH:
        found = [_joined_strings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op is node.MAX_REPEAT and value[1] is not node.MAXREPEAT and value[1] <= 1:
        inner = _joined_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined_strings(parts) -> set[str] | None:
    whole = {""}
    for op, value in parts:
        found = _strings(op, value)
        if found is None or len(whole) * len(found) > _MOST_STRINGS:
            return None
        whole = {a + b for a, b in product(whole, found)}
    return whole


def _both(a: Alternatives, b: Alternatives) -> Alternatives:
    return frozenset(x | y for x, y in product(a, b)) if len(a) * len(b) <= _MOST_STRINGS else a


def _trigrams(strings: set[str]) -> Alternatives:
    return frozenset(frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in strings)


def _mandatory(parts) -> Alternatives:
    needed, run = _ANY, {""}
    for op, value in parts:
        found = _strings(op, value)
        if found is not None and len(run) * len(found) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, found)}
            continue
        needed, run = _both(needed, _trigrams(run)), {""}
        if op is node.SUBPATTERN:
            needed = _both(needed, _mandatory(value[-1]))
        elif op is node.MAX_REPEAT and value[0] > 0:
            needed = _both(needed, _mandatory(value[2]))
        elif op is node.BRANCH:
            needed = _both(needed, frozenset().union(*map(_mandatory, value[1])))
    return _both(needed, _trigrams(run))


def trigram_query(pattern: str) -> Alternatives:
    """Sets of small-letter trigrams: each match of ``pattern`` has all trigrams of one set.

    A query with an empty set says that a match need not have any trigram.
    """
    found = _mandatory(pattern_parser.parse(pattern))
    return _ANY if frozenset() in found else found


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def _small(text: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def trigram_postings(docs: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """The inverted index ``trigram, key``: the texts that contain each trigram, in any case."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("small"), t))
    return (docs.select(_key(F.col(text)).alias("key"), _small(F.col(text)).alias("small"))
            .select("key", F.explode(held).alias("trigram")).distinct())


def _candidates(docs: DataFrame, queries: dict[str, Alternatives], text: str) -> DataFrame:
    """``key, rules``: the texts that each rule has to search."""
    spark = docs.sparkSession
    rows = [(kind, number, trigram, len(alternative)) for kind, query in queries.items()
            for number, alternative in enumerate(sorted(query, key=sorted)) for trigram in sorted(alternative)]
    wanted = spark.createDataFrame(rows, "kind string, alternative int, trigram string, size int")
    return (trigram_postings(docs, sorted({r[2] for r in rows}), text)
            .join(F.broadcast(wanted), "trigram").groupBy("key", "kind", "alternative")
            .agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size")).where("n = size")
            .groupBy("key").agg(F.collect_set("kind").alias("rules")))


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """Matches of a rule with their places, from the lengths of what lies between them."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        stop = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"),
                        stop.alias("stop"))
        # The text after the last match has no match beside it.
        return F.struct(stop.alias("at"), F.when(F.length(match["value"]) >= rule.least,
                                                 F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(matches, start, add, lambda end: end["spans"])


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text", found: str = "secrets") -> DataFrame:
    """``docs`` with the column ``found``: start, stop (exclusive, in characters) and kind of each.

    Spans are ordered by start and then by their rule's place in ``rules``;
    those of different rules may overlap. A null text has none, and repeated
    texts are searched in each row. A column with the new name is replaced.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) != _ANY}
    docs = docs.drop(found)
    joined = docs.withColumn("_rules", F.array().cast("array<string>"))
    if queries:
        folder = work_dir(docs.sparkSession, "secret-candidates")
        _candidates(docs, queries, text).write.parquet(folder)
        listed = docs.sparkSession.read.parquet(folder).select(F.col("key").alias("_key"), F.col("rules").alias("_rules"))
        size = listed.count() * (64 + 16 * len(queries))
        joined = docs.join(maybe_broadcast(listed, size), _key(F.col(text)) == F.col("_key"), "left").drop("_key")
    none = F.array().cast(SPAN)
    spans = [F.when((F.array_contains("_rules", rule.kind) if rule.kind in queries else F.lit(True))
                    & F.col(text).rlike(rule.pattern), _spans(F.col(text), order, rule)).otherwise(none)
             for order, rule in enumerate(rules)]
    ordered = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    return joined.withColumn(found, ordered).drop("_rules")


def redact_secrets(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with each secret replaced by its kind in brackets, overlapping ones by that of the first."""
    whole = F.col(text)

    def replace(state: Column, span: Column) -> Column:
        return F.when(span["start"] >= state["at"], F.struct(
            F.concat(state["out"], F.substring(whole, state["at"] + 1, span["start"] - state["at"]),
                     F.lit("["), span["kind"], F.lit("]")).alias("out"), span["stop"].alias("at"))) \
            .otherwise(F.struct(state["out"].alias("out"), F.greatest(state["at"], span["stop"]).alias("at")))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cut = F.aggregate("_secrets", start, replace, lambda end: F.concat(
        end["out"], F.substring(whole, end["at"] + 1, F.length(whole))))
    return (find_secrets(docs, rules, text, "_secrets")
            .withColumn(text, F.when(F.size("_secrets") > 0, cut).otherwise(whole)).select(docs.columns))
