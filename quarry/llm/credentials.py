"""Find secrets in texts through an inverted index of trigrams.

From each rule's pattern follows which three-letter strings a matching text must
hold. The index lists, for those trigrams, the documents that hold them;
intersecting its postings leaves few candidates per rule, and only they are
searched with the pattern. A rule without such trigrams searches every text.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sieve import sift
from quarry.session import materialize

_MOST_STRINGS = 64
_BLOCK = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern and how long ``group`` of a match must be at least."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


#: Rules in the order in which spans with the same start are listed.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("map_service", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: A trigram query: every clause must hold; a clause holds if one of its trigram sets is in the text.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any text matching ``pattern`` must hold.

    Walks the parsed pattern from left to right and keeps the strings that the
    part since the last break can match. Each string gives every third trigram and
    its last one, which together hold all its letters. An empty query means that no
    trigram is mandatory.
    """
    clauses: Query = []

    def flush(strings: set[str]) -> set[str]:
        # A string that holds another one asks for more than it and adds nothing.
        strings = {a for a in strings if not any(b != a and b in a for b in strings)}
        sets = [frozenset(s[i : i + 3] for i in {*range(0, len(s) - 2, 3), len(s) - 3} if i >= 0) for s in sorted(strings)]
        if all(sets):
            clauses.append([a for a in dict.fromkeys(sets) if not any(b < a for b in sets)])
        return {""}

    def strings_of(parts) -> set[str] | None:
        """All strings that ``parts`` can match, or None if they are too many."""
        found = {""}
        for op, value in parts:
            one = strings_of_part(str(op), value)
            if one is None or len(found) * len(one) > _MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, one)}
        return found

    def strings_of_part(op: str, value) -> set[str] | None:
        if op == "LITERAL":
            return {chr(value).lower()}
        if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            return {chr(code).lower() for _, code in value}
        if op == "SUBPATTERN":
            return strings_of(value[3])
        if op == "BRANCH":
            branches = [strings_of(branch) for branch in value[1]]
            return None if None in branches else set().union(*branches)
        if op == "MAX_REPEAT" and value[1] == 1:
            inner = strings_of(value[2])
            return inner if inner is None or value[0] else inner | {""}
        return None

    current = {""}
    for op, value in re._parser.parse(pattern):
        one = strings_of_part(str(op), value)
        if one is None or len(current) * len(one) > _MOST_STRINGS:
            current = flush(current)
            if one is not None:
                current = one
        else:
            current = {a + b for a, b in product(current, one)}
    flush(current)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram, doc_id`` for each of ``trigrams`` a text holds in any letter case."""
    # A column of its own: within the exploded array every search would lower the text again.
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def rule_candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document meets."""
    spark = docs.sparkSession
    wanted = [
        (trigram, kind, clause, choice, len(held), len(query))
        for kind, query in queries.items()
        for clause, choices in enumerate(query)
        for choice, held in enumerate(choices)
        for trigram in sorted(held)
    ]
    terms = spark.createDataFrame(wanted, "trigram string, kind string, clause int, choice int, held int, clauses int")
    postings = trigram_postings(docs, sorted({row[0] for row in wanted})).dropDuplicates()
    # The terms come from the rules alone, so their number doesn't depend on the texts.
    choices = (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("doc_id", "kind", "clause", "choice", "held", "clauses")
        .count()
        .where(F.col("count") == F.col("held"))
    )
    met = choices.groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("met"))
    return met.where(F.col("met") == F.col("clauses")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: SecretRule, rank: int) -> Column:
    """Array of ``start, rank, end, kind`` of the rule's matches in ``text``, in code points.

    The text between matches gives their places: a match starts after all
    pieces and matches before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    values = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    pieces = F.split("text", rule.pattern, -1)
    found = F.zip_with(
        F.slice(pieces, 1, F.size(matches)),
        F.arrays_zip(matches.alias("match"), values.alias("value")),
        lambda piece, m: F.struct(F.length(piece).alias("gap"), F.length(m["match"]).alias("n"), F.length(m["value"]).alias("value")),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def place(start: Column, matches: Column) -> Column:
        return F.aggregate(
            matches,
            F.struct(start.alias("at"), none.alias("spans")),
            lambda done, m: F.struct(
                (done["at"] + m["gap"] + m["n"]).alias("at"),
                F.when(
                    m["value"] >= rule.min_length,
                    F.array_append(
                        done["spans"],
                        F.struct(
                            (done["at"] + m["gap"]).alias("start"),
                            F.lit(rank).alias("rank"),
                            (done["at"] + m["gap"] + m["n"]).alias("end"),
                            F.lit(rule.kind).alias("kind"),
                        ),
                    ),
                )
                .otherwise(done["spans"])
                .alias("spans"),
            ),
        )["spans"]

    blocks = _blocks(found)
    lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, m: n + m["gap"] + m["n"]))
    placed = F.flatten(F.zip_with(_running(lengths, lambda a, b: a + b), blocks, place))
    return F.when(F.rlike("text", pattern), placed).otherwise(none)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``_BLOCK``.

    Appending copies an array, so lists are built in short blocks and then joined.
    """

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_BLOCK))
        return F.transform(starts, lambda start: F.slice(whole, start, F.lit(_BLOCK)))

    # Within the outer function, items are computed once and not again for every block.
    return F.transform(F.array(items), cut)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of whole numbers, all values before it combined, from 0 on."""
    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(
        values,
        start,
        lambda done, value: F.struct(
            combine(done["now"], value).alias("now"), F.array_append(done["before"], done["now"]).alias("before")
        ),
    )["before"]


def find_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_row: bool = False,
) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: its secrets by start, then in the rules' order.

    Each span holds ``start, rank, end, kind`` with code point positions, the end
    exclusive. Matches of one rule don't overlap; those of different rules may.
    A null or empty text has none. ``keep_row`` adds ``text`` and the other
    columns of ``docs`` as the struct ``row``.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *[F.struct(*others).alias("row")] * keep_row,
    )
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    candidates = materialize(rule_candidates(rows, queries), "candidates")
    maybe, surely_none = sift(rows, candidates)
    named = candidates.withColumnRenamed("doc_id", "_doc_id")
    checked = maybe.join(named, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").drop("_doc_id")
    checked = checked.unionByName(surely_none.withColumn("kinds", F.lit(None).cast("array<string>")))
    spans = []
    for rank, rule in enumerate(rules):
        found = _spans(rule, rank)
        spans.append(
            F.when(F.array_contains("kinds", rule.kind), found).otherwise(F.array())
            if rule.kind in queries
            else found
        )
    out = checked.withColumn("spans", F.array_sort(F.concat(*spans)))
    return out.select("doc_id", "spans", *["text", "row"] * keep_row)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans share one.

    Spans are replaced in blocks, each in its own piece of the text.
    """
    blocks = _blocks(spans)
    ends = F.transform(blocks, lambda block: F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0)))

    def replace(at: Column, block: Column) -> Column:
        stop = F.greatest(at, F.array_max(F.transform(block, lambda s: s["end"])))
        piece = F.struct(F.substring(text, at + 1, stop - at).alias("text"), at.alias("from"))
        return F.aggregate(
            block,
            F.struct(at.alias("at"), F.lit("").alias("out"), piece.alias("piece")),
            lambda done, s: F.struct(
                F.greatest(done["at"], s["end"]).alias("at"),
                F.when(
                    s["start"] >= done["at"],
                    F.concat(
                        done["out"],
                        F.substring(done["piece"]["text"], done["at"] - done["piece"]["from"] + 1, s["start"] - done["at"]),
                        F.lit(mask),
                    ),
                )
                .otherwise(done["out"])
                .alias("out"),
                done["piece"].alias("piece"),
            ),
        )["out"]

    masked = F.array_join(F.zip_with(_running(ends, F.greatest), blocks, replace), "")
    rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(masked, rest)).otherwise(text)
