"""Finding and replacing spans of a text in built-in expressions.

Positions count code points from 0, with the end exclusive. The work for a text grows with its length
plus its number of spans, never with their product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it for each element of a list."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running ``combine`` of a list, in a logarithmic number of sweeps."""

    def sweep(partial: Column, level: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            partial,
            lambda own, at: F.when(at < reach, own).otherwise(
                combine(partial[at - reach], own)
            ),
        )

    def scan(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(start) + 1).cast("int")), start, sweep
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str, context: int) -> Column:
    """The leftmost non-overlapping matches: ``value``, ``start``, ``end``, and the text ``before`` and ``after``.

    That context has up to ``context`` characters and stops at the neighbouring match.
    """

    def located(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, lambda earlier, own: earlier + own),
            lambda end, at: F.struct(
                values[at].alias("value"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                F.right(gaps[at], F.lit(context)).alias("before"),
                F.left(gaps[at + 1], F.lit(context)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return F.struct(
            values.alias("values"),
            F.when(F.size(values) > 0, F.split(text, pattern)).alias("gaps"),
        )

    return let(let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps), located)


def sort_spans_with_max_end(spans: Column) -> Column:
    """Each ``span`` with the ``reach`` of those before it: by start, the wider and then the earlier listed first."""
    keyed = F.transform(
        spans,
        lambda span, at: F.struct(span["start"], -span["end"], at, span.alias("span")),
    )

    def with_reach(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], F.greatest),
            lambda ends: F.transform(
                ordered,
                lambda span, at: F.struct(
                    span.alias("span"), F.zeroifnull(F.get(ends, at - 1)).alias("reach")
                ),
            ),
        )

    return let(F.sort_array(keyed)["span"], with_reach)


def redact(text: Column, spans: Column) -> Column:
    """The text with each of the ``spans (kind, start, end)`` replaced by ``[KIND]``; overlapping ones share a mark."""

    def rewrite(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_mark(placed: Column) -> Column:
            span, reach = placed["span"], placed["reach"]
            marked = F.concat(
                between(reach, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= reach, marked)

        marked = F.array_join(
            F.transform(sort_spans_with_max_end(spans), up_to_mark), ""
        )
        return F.concat(marked, between(F.array_max(spans["end"]), F.size(characters)))

    return F.when(F.size(spans) > 0, let(F.split(text, ""), rewrite)).otherwise(text)
