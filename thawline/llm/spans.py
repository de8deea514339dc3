"""Findings in a text: arrays of (kind, start, end, ...), in code points from 0, the end exclusive."""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans as `kind:start:end`, joined by commas, by start and then by the order of `kinds`."""
    order = array(*map(lit, kinds))
    ranked = transform(
        spans,
        lambda s: struct(
            s.start, array_position(order, s.kind), s.end, s.alias("span")
        ),
    )
    texts = transform(
        sort_array(ranked)["span"], lambda s: concat_ws(":", s.kind, s.start, s.end)
    )
    return array_join(texts, ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by `[kind]`. The spans are sorted by start; overlapping ones merge.

    The result is null if the text or the spans are. The cost is the text's length plus a sort of the spans.
    """

    def rebuild(given: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substring(given.points, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), piece), "UTF-32")

        def lead_up_to(span: Column, number: Column) -> Column:
            # The n-th span overlaps no earlier one exactly if the n smallest ends lie before its start.
            covered = given.ends[number]
            mark = concat(lit("["), span.kind, lit("]"))
            return when(
                span.start >= covered, concat(between(covered, span.start), mark)
            )

        rest = between(element_at(given.ends, -1), length(text))
        return concat(array_join(transform(spans, lead_up_to), ""), rest)

    # With four bytes to a code point, a piece is cut without reading what lies before it. As the element
    # of an array, the bytes and the ends are computed once, and not again for every span.
    points = encode(text, "UTF-32")
    ends = sort_array(array_prepend(spans["end"], 0))
    return transform(
        array(struct(points.alias("points"), ends.alias("ends"))), rebuild
    )[0]
