"""Pattern matches with their positions, built from column functions only.

A span is ``struct<start, place, end, kind, value, before, after>``: code point offsets
(the end is exclusive), the kind's place in its list, the matched text and the text just
around it.  Arrays of spans therefore sort by start, then by kind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def running_totals(numbers: Column) -> Column:
    """Inclusive running sums of an array of longs.

    Growing an array inside ``aggregate`` copies it at each step, so sums run within
    blocks first; a text with a million matches then stays affordable.
    """
    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
    zero = F.lit(0).cast("long")

    def sums(items: Column, first: Column) -> Column:
        seen = F.aggregate(
            items, F.array(first),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
        return F.slice(seen, 2, F.size(seen))

    blocks = F.transform(starts, lambda s: F.aggregate(
        F.slice(numbers, s, F.lit(BLOCK)), zero, lambda acc, x: acc + x))
    ends = sums(blocks, zero)
    inner = F.transform(starts, lambda s, i: sums(
        F.slice(numbers, s, F.lit(BLOCK)),
        F.when(i == 0, zero).otherwise(F.element_at(ends, F.greatest(i, F.lit(1))))))
    return F.when(F.size(numbers) > 0, F.flatten(inner)).otherwise(
        F.array().cast("array<bigint>"))


def find_spans(text: Column, matches: Column, pattern: str | Column, kind: str, place: int,
               keep: Callable[[Column], Column], around: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that satisfy ``keep``.

    ``matches`` must be a column that already holds ``regexp_extract_all(text, pattern, 0)``:
    texts without a match then skip all further work.  ``around`` is how many characters
    before and after a match to carry along.
    """
    gaps = F.split(text, pattern, -1)
    sizes = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                       lambda gap, m: (F.length(gap) + F.length(m)).cast("long"))

    def build(parts: Column) -> Column:
        return F.transform(parts["m"], lambda m, i: F.struct(
            (F.element_at(parts["ends"], i + 1) - F.length(m)).alias("start"),
            F.lit(place).alias("place"),
            F.element_at(parts["ends"], i + 1).alias("end"),
            F.lit(kind).alias("kind"),
            m.alias("value"),
            (F.right(F.element_at(parts["gaps"], i + 1), F.lit(around)) if around
             else F.lit("")).alias("before"),
            (F.left(F.element_at(parts["gaps"], i + 2), F.lit(around)) if around
             else F.lit("")).alias("after")))

    # One-element arrays bind the split and the sums once per row.
    bound = F.transform(F.array(F.struct(
        matches.alias("m"), gaps.alias("gaps"), running_totals(sizes).alias("ends"))), build)
    return F.when(F.size(matches) > 0, F.filter(F.flatten(bound), lambda s: keep(s["value"]))) \
        .otherwise(F.array().cast(SPANS))


SPANS = ("array<struct<start:bigint,place:int,end:bigint,kind:string,value:string,"
         "before:string,after:string>>")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def merged(arrays: Sequence[Column]) -> Column:
    return F.sort_array(F.concat(*arrays))
