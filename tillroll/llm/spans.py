"""Find and replace text spans using built-in Spark functions, in near-linear time in the text length.

A span is a struct of `start` (inclusive) and `end` (exclusive) code point offsets, plus the matching byte offsets.
Spark needs a linear scan to locate a code point, but can slice directly by byte offset.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Otherwise Catalyst re-evaluates it per array element in `func`."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, such as running sums or maxima, in O(log n) passes (Hillis and Steele 1986)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def run_scan(initial: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), initial, scan_step)

    return bind_once(values, run_scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their `value`.

    `pattern` must not match the empty string.
    """

    def build_spans(parts: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                parts["found"],
                lambda value, i: length_fn(parts["gaps"][i]) + length_fn(value),
            )
            return prefix_scan(lengths, lambda x, acc: x + acc)

        def build_span(value: Column, end: Column, byte_end: Column) -> Column:
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                (byte_end - F.octet_length(value)).alias("byte_start"),
                byte_end.alias("byte_end"),
                value.alias("value"),
            )

        end_offsets = F.array(
            compute_end_offsets(F.length), compute_end_offsets(F.octet_length)
        )
        return bind_once(
            end_offsets,
            lambda ends: F.transform(
                parts["found"],
                lambda value, i: build_span(value, ends[0][i], ends[1][i]),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return bind_once(
        F.struct(matches.alias("found"), F.split(text, pattern, -1).alias("gaps")),
        build_spans,
    )


def cumulative_coverage(spans: Column) -> Column:
    """Return the highest byte offset covered before each span and after the last. Spans must be sorted by start."""
    return F.array_prepend(prefix_scan(spans["byte_end"], F.greatest), 0)


def replace(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its `replacement`. Spans must be sorted by start and may overlap."""

    def rebuild_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(
                parts["bytes"], start + 1, F.greatest(end - start, F.lit(0))
            ).cast("string")

        def build_segment(span: Column, i: Column) -> Column:
            covered_end = parts["reach"][i]
            segment = F.concat(
                slice_text(covered_end, span["byte_start"]), span["replacement"]
            )
            return F.when(span["byte_end"] > covered_end, segment)

        suffix = slice_text(F.element_at(parts["reach"], -1), F.length(parts["bytes"]))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    parts = F.struct(
        text.cast("binary").alias("bytes"), cumulative_coverage(spans).alias("reach")
    )
    return F.when(F.size(spans) > 0, bind_once(parts, rebuild_text)).otherwise(text)
