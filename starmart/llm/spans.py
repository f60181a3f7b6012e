"""Places of regular-expression matches in whole texts, with SQL functions alone.

SQL has a function for all matches and one for the text between them, but none for positions. The
lengths of both, in turn, give every match's place, counted in characters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a match that are kept with it.
CONTEXT = 24

_MATCH = "array<struct<start:int,end:int,text:string,before:string>>"


def with_matches(docs: DataFrame, text: str, patterns: Mapping[str, str]) -> DataFrame:
    """``docs`` with a column per kind: its leftmost non-overlapping matches, as structs of ``start``,
    ``end`` (exclusive), ``text`` and ``before``, the characters that precede the match.

    A kind's pattern must not match the empty string.
    """
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(p), 0).alias(f"__found_{k}") for k, p in patterns.items()])
    # texts without a match, nearly all, are not split
    cut = found.select("*", *[F.when(F.size(f"__found_{k}") > 0, F.split(text, p, -1)).alias(f"__between_{k}") for k, p in patterns.items()])
    places = lambda k: F.expr(f"""
        coalesce(aggregate(
            sequence(0, size(__between_{k}) - 2),
            named_struct('at', 0, 'out', cast(array() AS {_MATCH})),
            (a, i) -> named_struct(
                'at', a.at + length(get(__between_{k}, i)) + length(get(__found_{k}, i)),
                'out', concat(a.out, array(named_struct(
                    'start', a.at + length(get(__between_{k}, i)),
                    'end', a.at + length(get(__between_{k}, i)) + length(get(__found_{k}, i)),
                    'text', get(__found_{k}, i),
                    'before', right(get(__between_{k}, i), {CONTEXT}))))),
            a -> a.out), cast(array() AS {_MATCH}))""")
    located = cut.select(*docs.columns, *[places(k).alias(k) for k in patterns])
    return located


def labelled(spans: Mapping[str, Column], by: str) -> Column:
    """The spans of all kinds in one array of structs with ``kind``, ``start`` and ``end``, sorted by
    start then kind, or for ``by='kind'`` by kind then start. Kinds rank as they are listed."""

    def ranked(rank: int, kind: str) -> Column:
        order = {"start": lambda m: [m["start"].alias("start"), F.lit(rank).alias("rank")],
                 "kind": lambda m: [F.lit(rank).alias("rank"), m["start"].alias("start")]}[by]
        return F.transform(spans[kind], lambda m: F.struct(*order(m), m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[ranked(rank, kind) for rank, kind in enumerate(spans)]))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, spans: str) -> Column:
    """The text with every span, sorted by start, replaced by its kind in brackets; overlapping spans
    share the first one's mark."""
    return F.expr(f"""
        aggregate({spans}, named_struct('at', 0, 'out', ''),
            (a, s) -> named_struct(
                'at', greatest(a.at, s.end),
                'out', if(s.start < a.at, a.out,
                          concat(a.out, substring({text}, a.at + 1, s.start - a.at), '[', upper(s.kind), ']'))),
            a -> concat(a.out, substring({text}, a.at + 1)))""")
