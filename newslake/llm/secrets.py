"""Secret scanning through a trigram index, with Spark functions only.

Each rule is a regular expression.  From its mandatory parts follows a Boolean query
over trigrams that every matching text must satisfy.  The index lists, for each trigram
some rule asks for, the texts that hold it; intersecting those lists leaves few texts, and
only they are searched with the rule.  A rule without mandatory trigrams, such as a bare
run of hex digits, is searched for in every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.session import staged
from newslake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """What counts as a secret of one kind: matches whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGN, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Formats that issuers of keys document.
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
REDACTED = "[SECRET]"
# Alternatives a rule's literal text may have before the index stops telling them apart.
MOST_ALTERNATIVES = 64
# Matches gathered at a time.  Each one added copies those gathered before it.
GROUP = 256
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"

Query = list[list[frozenset[str]]]


def _trigram_sets(texts: set[str]) -> list[frozenset[str]]:
    """The trigrams of each text, without texts whose trigrams include all those of another."""
    sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in texts}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _exact_texts(node) -> set[str] | None:
    """All lower-case texts one part of an expression can match, or None if they are too many."""
    kind, value = node
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN and all(part[0] is ops.LITERAL for part in value) and len(value) <= 4:
        return {chr(part[1]).lower() for part in value}
    if kind is ops.SUBPATTERN:
        return _exact_sequence(value[-1])
    if kind is ops.BRANCH:
        found = [_exact_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is ops.MAX_REPEAT and value[0] in (0, 1) and value[1] == 1:
        inner = _exact_sequence(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _exact_sequence(nodes) -> set[str] | None:
    texts = {""}
    for node in nodes:
        ends = _exact_texts(node)
        if ends is None or len(texts) * len(ends) > MOST_ALTERNATIVES:
            return None
        texts = {a + b for a, b in product(texts, ends)}
    return texts


def trigram_query(pattern: str) -> Query:
    """Clauses that all hold for a matching text; a clause holds if all trigrams of one alternative occur.

    Trigrams are in lower case, as is the index.  No clauses mean that any text may match.
    """
    clauses, texts = [], {""}
    for node in [*regex_parser.parse(pattern), None]:
        ends = _exact_texts(node) if node else None
        if ends is not None and len(texts) * len(ends) <= MOST_ALTERNATIVES:
            texts = {a + b for a, b in product(texts, ends)}
            continue
        if min(map(len, texts)) >= 3:
            clauses.append(_trigram_sets(texts))
        texts = ends or {""}
    return clauses


def _text_key(text: Column) -> Column:
    """Equal texts share postings; texts that merely share a hash are told apart when searched."""
    return F.xxhash64(text)


def trigram_index(docs: DataFrame, trigrams: list[str], text_column: str = "text") -> DataFrame:
    """Postings (trigram, text_key) of the given lower-case trigrams, each text once."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    keyed = docs.select(_text_key(text).alias("text_key"), F.lower(text).alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    return keyed.select("text_key", F.explode(held).alias("trigram")).distinct()


def candidate_texts(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """text_key and the kinds whose trigram query the text satisfies.

    One text has at most one posting for each trigram the rules ask for.
    """

    def holds(query: Query) -> Column:
        clauses = [
            reduce(Column.__or__, (F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(alternative))))) == len(alternative) for alternative in clause))
            for clause in query
        ]
        return reduce(Column.__and__, clauses)

    held = index.groupBy("text_key").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*(F.when(holds(query), F.lit(kind)) for kind, query in queries.items())))
    return held.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _by_groups(items: Column, fold: Callable[[Column, Column], Column], out_type: str) -> Column:
    """Pass ``items`` to ``fold(at, group)`` in groups; returns the last at and outs, what each group gave.

    ``fold`` gives (at, out); its ``at`` is 0 for the first group, then what the group before gave.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{out_type}>").alias("outs"))

    def over(items: Column) -> Column:
        def add(state: Column, first: Column) -> Column:
            done = fold(state["at"], F.slice(items, first, F.lit(GROUP)))
            return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["outs"], F.array(d["out"])).alias("outs")))

        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(GROUP)), start, add)

    return _let(items, over)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost, non-overlapping matches of ``rule`` as (start, order, end, kind), in code points.

    The texts between matches and the matches themselves, in turn, give every position.
    """
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.least else hits
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"), judged.alias("judged"))
    none = F.array().cast(SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = part["hit"].isNotNull() & (F.char_length(part["judged"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    def fold(at: Column, group: Column) -> Column:
        return F.aggregate(group, F.struct(at.alias("at"), none.alias("out")), add)

    return F.when(text.rlike(rule.pattern), F.flatten(_by_groups(parts, fold, SPANS)["outs"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """``docs`` with secrets: every match of every rule as (start, order, end, kind), by start and then rule.

    Whole texts are searched; a null text counts as empty.  Positions are code points, ends
    are exclusive, and spans of different rules may overlap.  Rows and other columns stay, but
    for a column named secrets, which is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for clause in query for alternative in clause for t in alternative})
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(*(c for c in docs.columns if c != "secrets"), _text_key(text).alias("_text_key"))
    if indexed:
        # Staged, so that Spark knows its size and sends few candidates to the texts, not texts to them.
        candidates = staged(candidate_texts(trigram_index(docs, trigrams, text_column), indexed), "secret-candidates")
        rows = rows.join(candidates.toDF("_text_key", "_kinds"), "_text_key", "left")
    else:
        rows = rows.withColumn("_kinds", F.array().cast("array<string>"))
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        none = F.array().cast(SPANS)
        listed = F.coalesce(F.array_contains("_kinds", F.lit(rule.kind)), F.lit(False))
        found.append(F.when(listed, spans).otherwise(none) if rule.kind in indexed else spans)
    return rows.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_text_key", "_kinds")


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span in secrets replaced by ``[SECRET]``; overlapping spans become one."""
    text = F.col(text_column)

    def fold(at: Column, group: Column) -> Column:
        """Clean the stretch of text from ``at`` to the last end in ``group``."""
        last = F.greatest(at, F.array_max(F.transform(group, lambda span: span["end"])))

        def clean(part: Column) -> Column:
            def skip(state: Column, span: Column) -> Column:
                kept = F.substring(part, state["at"] - at + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
                mark = F.when(span["start"] >= state["at"], F.lit(REDACTED)).otherwise("")
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, mark).alias("out"))

            return F.aggregate(group, F.struct(at.alias("at"), F.lit("").alias("out")), skip)

        return _let(F.substring(text, at + 1, last - at), clean)

    def whole(done: Column) -> Column:
        return F.concat(F.array_join(done["outs"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))

    clean = _let(_by_groups(F.col("secrets"), fold, "string"), whole)
    return docs.withColumn(text_column, F.when(F.size("secrets") > 0, clean).otherwise(text))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans")
    )
