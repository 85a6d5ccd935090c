"""Scan of whole texts for credentials, with an inverted trigram index in front of the rules.

Every rule is a regular expression.  From it follows a Boolean query over
three-letter pieces that any match must contain.  The index lists, for each
queried trigram, the texts that contain it; a rule's query is answered by
intersecting and uniting these lists.  Only the texts it leaves are searched
with the rule's expression.  A rule without mandatory trigrams is run on all
texts.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.tables import joinable, stored

#: Sets of possible literals larger than this are not followed any further.
MAX_LITERALS = 32
#: Entries that all posting lists of a block have together, on average: 4 MB.
BLOCK_ENTRIES = 500_000
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters are secrets."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Forms of keys and tokens that their issuers publish.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + ISSUER_RULES

#: All clauses must hold; a clause holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What lower-cased trigrams any text that matches ``pattern`` contains; empty if it proves none."""
    clauses: Query = []

    def close(literals: set[str]) -> None:
        if literals and min(map(len, literals)) >= 3:
            options = {frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in literals}
            clauses.append(sorted((o for o in options if not any(other < o for other in options)), key=sorted))

    def follow(items, before: set[str]) -> set[str]:
        """Literals that may stand before the next item; those that end here become clauses."""
        for kind, value in items:
            options = literals_of(kind, value)
            if options is not None and len(before) * len(options) <= MAX_LITERALS:
                before = {a + b for a in before for b in options}
                continue
            close(before)
            before = {""}
            if str(kind) == "SUBPATTERN":
                close(follow(value[3], {""}))
        return before

    def literals_of(kind, value) -> set[str] | None:
        """All strings an item can match, or None if they are too many."""
        name = str(kind)
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if name == "SUBPATTERN":
            return sequence(value[3])
        if name == "BRANCH":
            options = [sequence(x) for x in value[1]]
            return None if None in options else set().union(*options)
        if name == "MAX_REPEAT" and value[1] == 1:
            once = sequence(value[2])
            return None if once is None else once | ({""} if value[0] == 0 else set())
        return None

    def sequence(items) -> set[str] | None:
        found = {""}
        for kind, value in items:
            options = literals_of(kind, value)
            if options is None or len(found) * len(options) > MAX_LITERALS:
                return None
            found = {a + b for a in found for b in options}
        return found

    close(follow(regex_parser.parse(pattern), {""}))
    return clauses


def posting_lists(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The inverted index of all whole texts: ``trigram``, ``block`` and ``texts``, those that contain it in any letter case.

    Only trigrams that a rule's query names are listed.  A text is known by a
    64-bit hash, so copies share one entry, and texts that share a hash by
    chance are only searched needlessly.  The hash also deals texts out to
    blocks, whose number follows from that of the entries, so a frequent
    trigram has many lists of limited length.
    """
    names = sorted({t for rule in rules for clause in trigram_query(rule.pattern) for option in clause for t in option})
    queried = F.array(*map(F.lit, names)).cast("array<string>")
    contained = _with(F.lower("text"), lambda lowered: F.filter(queried, lambda t: F.contains(lowered, t)))
    entries = stored(docs.select(F.xxhash64("text").alias("hash"), F.explode(contained).alias("trigram")), "trigrams")
    blocks = entries.count() // BLOCK_ENTRIES + 1
    return entries.groupBy("trigram", F.pmod("hash", F.lit(blocks)).alias("block")).agg(F.collect_set("hash").alias("texts"))


def candidate_texts(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``hash`` of each text that satisfies the query of some rule, and the places of these rules as ``ranks``."""
    def texts(rule: Rule) -> Column:
        clauses = [reduce(F.array_union, [reduce(F.array_intersect, [F.coalesce(F.col("lists")[t], F.array().cast("array<bigint>"))
                                                                     for t in sorted(option)]) for option in clause])
                   for clause in trigram_query(rule.pattern)]
        return reduce(F.array_intersect, clauses)

    lists = F.map_from_entries(F.collect_list(F.struct("trigram", "texts"))).alias("lists")
    found = [F.struct(F.lit(i).alias("rank"), texts(rule).alias("texts")) for i, rule in enumerate(rules) if trigram_query(rule.pattern)]
    return (postings.groupBy("block").agg(lists).select(F.inline(F.array(*found)))
            .select("rank", F.explode("texts").alias("hash")).groupBy("hash").agg(F.collect_set("rank").alias("ranks")))


SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often and deep inside it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, first: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place in an array of numbers, what comes before it, combined.

    Arrays only grow by being copied.  So the values are cut into blocks, as many
    as a block has values, which keeps every copy short.
    """
    def within(block: Column, start: Column) -> Column:
        so_far = F.struct(start.alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(block, so_far, lambda s, v: F.struct(
            combine(s["last"], v).alias("last"), F.concat(s["all"], F.array(s["last"])).alias("all")), lambda s: s["all"])

    def cut(values: Column) -> Column:
        count = F.greatest(F.size(values), F.lit(1))
        size = F.ceil(F.sqrt(count)).cast("int")
        return F.transform(F.sequence(F.lit(1), count, size), lambda i: F.slice(values, i, size))

    def join(blocks: Column) -> Column:
        starts = within(F.transform(blocks, lambda b: F.aggregate(b, first, combine)), first)
        return F.flatten(F.zip_with(blocks, starts, within))

    return _with(values, lambda v: _with(cut(v), join))


def rule_spans(text: Column, rule: Rule, rank: int, measure: Callable[[Column], Column] = F.char_length) -> Column:
    """Spans of a rule's matches, leftmost first and not overlapping, in the units of ``measure``.

    The lengths of the matches and of the pieces between them give the places.
    """
    def spans(matches: Column) -> Column:
        before = _running(F.transform(matches, lambda m: m["gap"] + m["width"]), F.lit(0), lambda a, b: a + b)
        placed = F.zip_with(matches, before, lambda m, b: F.struct(
            (b + m["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (b + m["gap"] + m["width"]).alias("end"),
            m["value"].alias("value")))
        return F.transform(F.filter(placed, lambda s: s["value"] >= rule.min_length),
                           lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "kind", "end")]))

    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    pieces = F.split(text, rule.pattern, -1)  # one more than matches
    matches = F.transform(F.filter(F.arrays_zip(found.alias("match"), values.alias("value"), pieces.alias("gap")), lambda m: m["match"].isNotNull()),
                          lambda m: F.struct(measure(m["match"]).alias("width"), F.char_length(m["value"]).alias("value"), measure(m["gap"]).alias("gap")))
    return _with(matches, spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measure: Callable[[Column], Column] = F.char_length) -> DataFrame:
    """Adds ``secrets``: the spans of all rules' matches, by start and then in the rules' order.

    A span has ``start``, ``rank`` (the rule's place), ``kind`` and ``end``
    (exclusive), in code points unless ``measure`` counts something else.  Null
    and empty texts have none.  A column that is already called ``secrets`` is
    replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    whole = docs.select(F.struct("*").alias("document"), text)  # so that no name can clash
    if any(trigram_query(rule.pattern) for rule in rules):
        candidates = joinable(candidate_texts(posting_lists(docs.select(text), rules), rules))
        whole = whole.withColumn("hash", F.xxhash64("text")).join(candidates, "hash", "left")

    def spans(rule: Rule, rank: int) -> Column:
        found = rule_spans(F.col("text"), rule, rank, measure)
        if not trigram_query(rule.pattern):
            return found
        return F.when(F.array_contains("ranks", rank), found).otherwise(F.array().cast(f"array<{SPAN}>"))

    found = whole.select("document", F.array_sort(F.concat(*[spans(rule, i) for i, rule in enumerate(rules)])).alias("secrets"))
    return found.select(*[F.col("document").getField(c).alias(c) for c in docs.columns if c != "secrets"], "secrets")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; touching and overlapping spans share one."""
    def masked(x: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            """Parts of bytes are found without reading what is before them."""
            return F.substring(x["data"], start + 1, end - start).cast("string")

        covered = _running(x["secrets"]["end"], F.lit(-1), lambda a, b: F.greatest(a, b))
        marked = F.zip_with(x["secrets"], covered, lambda s, c: F.when(
            s["start"] > c, F.concat(part(F.greatest(c, F.lit(0)), s["start"]), F.lit(MASK))).otherwise(F.lit("")))
        return F.concat(F.array_join(marked, ""), part(F.array_max(x["secrets"]["end"]), F.octet_length(x["data"])))

    text = F.col("text")
    found = find_secrets(docs.select(F.struct("*").alias("document"), text.cast("string")), rules, F.octet_length)  # so that no name can clash
    whole = F.struct(text.cast("binary").alias("data"), "secrets")
    result = found.select("document", F.when(F.size("secrets") > 0, _with(whole, masked)).otherwise(text).alias("text"))
    return result.select(*[text if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each base rule, a digest of their spans, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(rule: Rule) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == rule.kind)

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(of_kind(rule)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return (find_secrets(docs.select("doc_id", "text"))
            .select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")))
