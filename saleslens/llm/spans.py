"""Find and replace regex matches using only built-in Spark functions.

A span is a struct with a ``start`` and an exclusive ``end`` in code points, plus the equivalent
byte offsets ``first_byte`` and ``end_byte``. Slicing by code point scans from the start of the
text, but slicing by byte does not, so runtime stays near-linear even with a million spans per text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from saleslens.llm.arrays import let, prefix_scan


def matches(text: Column, pattern: str) -> Column:
    """Return a span with the ``value`` of each match. The pattern must not match an empty string.

    Spark does not return match offsets, so they are computed as prefix sums of gap and match lengths.
    """

    def add_lengths(left: Column, right: Column) -> Column:
        return struct(
            *((left[unit] + right[unit]).alias(unit) for unit in ("chars", "bytes"))
        )

    def get_lengths(value: Column) -> Column:
        return struct(length(value).alias("chars"), octet_length(value).alias("bytes"))

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end.chars - length(value)).alias("start"),
            end.chars.alias("end"),
            (end.bytes - octet_length(value)).alias("first_byte"),
            end.bytes.alias("end_byte"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        deltas = zip_with(
            gaps,
            values,
            lambda gap, value: add_lengths(get_lengths(gap), get_lengths(value)),
        )
        spans = zip_with(values, prefix_scan(deltas, add_lengths), build_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def label_span(span: Column, kind: str, replacement: Column) -> Column:
    """Add ``kind`` and ``replacement`` fields to a span."""
    return span.withField("kind", lit(kind)).withField("replacement", replacement)


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort by start. For equal bounds, keep the first."""

    def add_sort_key(span: Column, index: Column) -> Column:
        keys = {"start": span.start, "longest": -span.end, "place": index, "span": span}
        return struct(*(key.alias(name) for name, key in keys.items()))

    def keep_outermost(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda s, i: (i == 0) | (s.end > get(running_max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans.end, greatest), filter_by_max_end)

    return let(sort_array(transform(spans, add_sort_key)).span, keep_outermost)


def replace_spans(text: Column, spans: Column) -> Column:
    """Apply each span's replacement. Overlapping spans are merged and use the first replacement."""

    def rebuild_text(inputs: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap_start = coalesce(get(inputs.spans, index - 1).end_byte, lit(0))
            gap = substring(
                inputs.raw, gap_start + 1, span.first_byte - gap_start
            ).cast("string")
            return when(span.first_byte >= gap_start, concat(gap, span.replacement))

        suffix = substr(inputs.raw, element_at(inputs.spans, -1).end_byte + 1).cast(
            "string"
        )
        return concat_ws("", transform(inputs.spans, build_segment), suffix)

    inputs = struct(
        text.cast("binary").alias("raw"), drop_nested_spans(spans).alias("spans")
    )
    return when(size(spans) > 0, let(inputs, rebuild_text)).otherwise(text)
