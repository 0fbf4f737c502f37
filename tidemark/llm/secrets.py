"""Finding secrets through an inverted index of trigrams.

Each rule is a regular expression.  From its syntax follows a Boolean query of
trigrams that any match must contain.  The documents are indexed by these
trigrams, the postings are intersected as the queries say, and only the documents
left are searched with the expression itself.  A rule without mandatory trigrams
searches every document.

Everything runs in Spark's own functions.  The patterns use only syntax that
means the same in Python, where the trigrams are derived, and in Java, where
they are matched.
"""

from __future__ import annotations

import re._constants as syntax
import re._parser as parser
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``measured`` has ``least`` characters or more."""

    kind: str
    pattern: str
    measured: int = 0
    least: int = 0


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

#: Most strings that one stretch of a pattern is spelled out into, and most letters of a class.
_MOST_STRINGS, _MOST_LETTERS = 32, 8

#: A query in conjunctive form: one of each group of alternatives must occur with all its trigrams.
Query = list[set[frozenset[str]]]


def _required(strings: set[str]) -> Query:
    """What holds where one of the strings occurs."""
    alternatives = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    needed = {a for a in alternatives if not any(b < a for b in alternatives)}
    return [] if frozenset() in needed else [needed]


def _spelled(items: Sequence) -> tuple[set[str] | None, Query]:
    """The strings that a sequence stands for (None if too many to spell out), and its query."""
    whole, query, strings = True, [], {""}
    for op, value in items:
        exact, inner = None, []
        if op is syntax.LITERAL:
            exact = {chr(value).lower()}
        elif op is syntax.IN and all(o is syntax.LITERAL for o, _ in value) and len(value) <= _MOST_LETTERS:
            exact = {chr(v).lower() for _, v in value}
        elif op is syntax.SUBPATTERN:
            exact, inner = _spelled(value[-1])
        elif op is syntax.BRANCH:
            ways = [_spelled(way) for way in value[1]]
            if all(way is not None for way, _ in ways):
                exact = set().union(*(way for way, _ in ways))
        elif op is syntax.MAX_REPEAT:
            least, most, repeated = value
            once, inner = _spelled(repeated)
            if most == 1 and once is not None:
                exact = once | {""}
            elif least == most and once is not None:
                exact = {"".join(p) for p in product(once, repeat=least)} if len(once) ** least <= _MOST_STRINGS else None
            inner = (inner if once is None else _required(once)) if least else []
        if exact is not None and len(strings) * len(exact) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in exact}
            continue
        query += _required(strings) + (inner if exact is None else _required(exact))
        whole, strings = False, {""}
    return (strings, []) if whole else (None, query + _required(strings))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of a pattern must contain; empty if there are none."""
    strings, query = _spelled(parser.parse(pattern))
    return query if strings is None else _required(strings)


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of the documents: ``trigram`` and ``doc_id`` wherever the one occurs in the other."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def _fulfilled(query: Query, has: Callable[[str], Column]) -> Column:
    """Whether a document fulfils a query, where ``has`` tells if it has a trigram."""
    alternative = lambda trigrams: reduce(Column.__and__, map(has, sorted(trigrams)))
    one_of = lambda group: reduce(Column.__or__, map(alternative, sorted(group, key=sorted)))
    return reduce(Column.__and__, map(one_of, query))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rule whose query the document's postings fulfil.

    Postings are gathered by document, so a frequent trigram burdens no task.
    """
    has = lambda t: F.array_contains("trigrams", t)
    kinds = [F.when(_fulfilled(query, has), F.lit(kind)) for kind, query in queries.items()]
    by_document = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    return by_document.select(F.col("doc_id").alias("of"), F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each long value of an array combined with all before it, for an associative function such as a sum.

    Appending to an array copies it, so the array is worked through in blocks of about the
    square root of its length.
    """
    longs = "array<long>"

    def along(block: Column) -> Column:
        add = lambda done, value: F.array_append(done, F.when(F.size(done) == 0, value).otherwise(combine(F.element_at(done, -1), value)))
        return F.aggregate(block, F.array().cast(longs), add)

    def joined(blocks: Column) -> Column:
        ends = along(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return _let(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            block, lambda value: F.when(i == 0, value).otherwise(combine(F.get(ends, i - 1), value))))))

    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda at: along(F.slice(values, at, width)))
    return F.when(F.size(values) == 0, F.array().cast(longs)).otherwise(_let(blocks, joined))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Start, order, kind and end of each match, in characters; the end is exclusive.

    Matches begin where the text between them ends: split() gives what lies
    between, and regexp_extract_all() the matches.
    """
    pattern = F.lit(rule.pattern)
    whole, measured = (F.regexp_extract_all(text, pattern, F.lit(group)) for group in (0, rule.measured))
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s).cast("long"))
    found = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("before"), lengths(whole).alias("whole"), lengths(measured).alias("measured"))

    def placed(matches: Column) -> Column:
        ends = _running(F.transform(matches, lambda m: m["before"] + F.coalesce(m["whole"], F.lit(0))), lambda a, b: a + b)
        span = lambda m, end: F.struct((end - m["whole"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.array_compact(F.zip_with(matches, ends, lambda m, end: F.when(m["measured"] >= max(1, rule.least), span(m, end))))

    none = F.array().cast("array<struct<start:long,order:int,kind:string,end:long>>")
    return F.when(F.rlike(text, pattern), _let(found, placed)).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` as struct ``document``, with the ``secrets`` found in its text.

    ``docs`` has ``doc_id`` and ``text``.  Secrets are structs of ``start``,
    ``order`` (of the rule), ``kind`` and ``end``, by start and then order; a null
    text has none.  Matches of one rule don't overlap, those of several may.
    Documents join the candidates by id.  Texts that fulfil a query by themselves move
    along to be searched; the others move only if ``document.text`` is used later on.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}

    def searched(text: str, by_index: bool) -> list[Column]:
        spans = {order: _spans(F.coalesce(text, F.lit("")), rule, order) for order, rule in enumerate(rules) if (rule.kind in indexed) == by_index}
        return [F.when(F.array_contains("kinds", rules[order].kind), found) if by_index else found for order, found in spans.items()]

    rows = docs.select("doc_id", F.struct("*").alias("document"), F.array(*searched("text", False)).alias("spans"), F.lower("text").alias("lowered"))
    if indexed:
        trigrams = sorted({t for query in indexed.values() for group in query for way in group for t in way})
        found = candidates(postings(docs, trigrams), indexed)
        fulfils = reduce(Column.__or__, (_fulfilled(query, lambda t: F.contains("lowered", F.lit(t))) for query in indexed.values()))
        left_out = F.when(F.col("fulfils"), None).otherwise(F.col("document.text"))
        rows = (
            rows.select("doc_id", "document", "spans", fulfils.alias("fulfils"))
            .select("doc_id", "spans", F.col("document").withField("text", left_out).alias("document"), F.when(F.col("fulfils"), F.col("document.text")).alias("moved"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select(
                F.col("document").withField("text", F.coalesce("moved", "document.text")).alias("document"),
                F.concat("spans", F.array_compact(F.array(*searched("moved", True)))).alias("spans"),
            )
        )
    return rows.select("document", F.array_sort(F.flatten("spans")).alias("secrets"))


def redacted(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with a mask in place of each stretch that secrets cover.

    What lies between is taken from blocks of the text, as finding a place in a long text means reading all before it.
    """
    size = 4096
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))

    def masked(both: Column) -> Column:
        blocks, secrets = both["blocks"], both["secrets"]
        covered = _running(F.transform(secrets, lambda s: s["end"]), lambda a, b: F.greatest(a, b))

        def clear(start: Column, end: Column) -> Column:
            first = F.floor(start / size).cast("int")
            across = F.slice(blocks, first + 1, F.ceil(end / size).cast("int") - first)
            return F.when(end > start, F.substring(F.array_join(across, ""), (start % size + 1).cast("int"), (end - start).cast("int"))).otherwise("")

        def pieces(covered: Column) -> Column:
            before = lambda i: F.coalesce(F.get(covered, i - 1), F.lit(0))
            parts = F.transform(secrets, lambda s, i: F.when((i == 0) | (s["start"] >= before(i)), F.concat(clear(before(i), s["start"]), F.lit(mask))))
            rest = clear(F.element_at(covered, -1), both["length"])
            return F.concat(F.array_join(parts, ""), rest)

        return _let(covered, pieces)

    parts = F.struct(blocks.alias("blocks"), secrets.alias("secrets"), F.length(text).cast("long").alias("length"))
    return F.when(F.size(secrets) > 0, _let(parts, masked)).otherwise(text)
