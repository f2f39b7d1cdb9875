"""Finding pattern matches and their places in text with Spark expressions.

Spark's regular-expression functions return matched text but not where it
stands. Splitting the same text at the same pattern gives the stretches in
between, and adding up the lengths of both gives every place. Places count
code points from 0; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,match:string,before:string>"
NO_SPANS = f"array<{SPAN}>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, hints: tuple[str, ...] = (),
               context: int = 40) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    ``rank`` orders kinds that start at one place. ``before`` holds up to
    ``context`` characters between the previous match and this one. Every
    match contains one of the plain strings ``hints``, if there are any; texts
    without them are not searched.
    """
    none = F.array().cast(NO_SPANS)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("m"), g.alias("g")))

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + F.length(step["g"])
        end = start + F.length(step["m"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), step["m"].alias("match"),
            F.right(step["g"], F.lit(context)).alias("before"),
        ).cast(SPAN)
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(
        F.filter(steps, lambda s: s["m"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        add, lambda seen: seen["spans"],
    )
    there = text.rlike(pattern)
    if hints:
        there = reduce(or_, [F.contains(text, F.lit(h)) for h in hints]) & there
    return F.when(there, placed).otherwise(none)


def all_spans(*arrays: Column) -> Column:
    """Several span arrays as one, by start, then rank."""
    return F.sort_array(F.concat(*arrays))


def spell_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the array's order."""
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                     s["end"].cast("string"))))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")
