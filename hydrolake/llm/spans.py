"""Column expressions over arrays of spans, which are structs with a `start` and an `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(total, acc[i - stride])
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build the half-open span [`start`, `end`)."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def build_spans(starts: Column, max_ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: _starts_new_run(start, F.get(max_ends, i - 1))
        )
        run_ends = F.filter(
            max_ends, lambda end, i: _starts_new_run(F.get(starts, i + 1), end)
        )
        return F.zip_with(run_starts, run_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(max_ends, lambda ends: build_spans(starts, ends)),
        )

    return let(F.sort_array(spans), merge_sorted)


def span_gaps(merged_spans: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after the spans produced by `merge_spans`."""
    starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
    return F.zip_with(
        starts, F.concat(merged_spans["start"], F.array(text_length)), span
    )


def _starts_new_run(start: Column, prev_max_end: Column) -> Column:
    return F.coalesce(start > prev_max_end, F.lit(True))
