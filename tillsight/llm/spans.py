"""SQL expressions that find, filter and redact spans in the ``text`` column.

Offsets are zero-based code point positions with exclusive ends. All operations are row-local, so
there is no shuffle, and no step is quadratic in the number of matches in a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.expressions import comma_separated

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, certain: boolean>>"
_CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class CandidatePattern:
    """A Java regular expression whose leftmost, non-overlapping matches are candidate spans.

    ``needs`` is a cheap prefilter that must hold for the text to contain a match; it may use
    ``has_digit``. ``certain`` and ``plausible`` are predicates on a match's ``value`` and on the
    short context ``before`` and ``after`` it. Matches that fail ``plausible`` are dropped.
    Context that may start farther back must be part of the pattern: ``lead`` computes the length
    of that prefix from ``value``, and the prefix is excluded from the span.
    """

    kind: str
    pattern: str
    needs: str = "true"
    certain: str = "false"
    plausible: str = "true"
    lead: str = "0"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL variable bindings, each evaluated once in the order given."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def exclusive_scan(array_expr: str, combine_expr: str) -> str:
    """Build an exclusive prefix scan over an array of non-negative integers.

    ``combine_expr`` is an expression in ``total`` and ``item``. Appending to an array copies it,
    so the scan runs over blocks of about the square root of the array length.
    """

    def scan(items: str, initial: str) -> str:
        step = f"transform(array(element_at(totals, -1)), total -> {combine_expr})"
        return f"aggregate({items}, array({initial}), (totals, item) -> concat(totals, {step}))"

    block_scan = f"slice({scan('block', 'openings[b]')}, 1, size(block))"
    return let(
        f"flatten(transform(blocks, (block, b) -> {block_scan}))",
        items=array_expr,
        width="int(sqrt(size(items))) + 16",
        blocks="transform(sequence(0, size(items), width), b -> slice(items, b + 1, width))",
        openings=scan(
            f"transform(blocks, b -> aggregate(b, 0, (total, item) -> {combine_expr}))",
            "0",
        ),
    )


def candidate_spans(patterns: Sequence[CandidatePattern]) -> str:
    """Build an array of the plausible matches of all patterns, empty for a null text.

    Matches may overlap. Each has ``start``, ``end``, ``kind``, ``certain``, its pattern index
    (``generator``), its ``value``, and the context ``before`` and ``after`` it.
    """

    def case_by_pattern(attribute: str) -> str:
        cases = (
            f"WHEN {index} THEN {getattr(p, attribute)}"
            for index, p in enumerate(patterns)
        )
        return f"CASE rule.number {' '.join(cases)} END"

    rules = comma_separated(
        f"struct({index} AS number, '{p.kind}' AS kind, r'{p.pattern}' AS pattern, "
        f"coalesce(text <> '' AND ({p.needs}), false) AS applies)"
        for index, p in enumerate(patterns)
    )
    span_struct = let(
        f"IF({case_by_pattern('plausible')}, named_struct('start', start + {case_by_pattern('lead')}, "
        f"'end', start + length(value), 'kind', rule.kind, 'certain', {case_by_pattern('certain')}, "
        "'generator', rule.number, 'value', value, 'before', before, 'after', after), NULL)",
        start="offsets[n] + length(gaps[n])",
        before=f"right(gaps[n], {_CONTEXT_CHARACTERS})",
        after=f"left(gaps[n + 1], {_CONTEXT_CHARACTERS})",
    )
    # The matches and the gaps between them make up the text, so their lengths give the offsets.
    strides = "transform(found, (value, n) -> length(gaps[n]) + length(value))"
    span_array = let(
        f"transform(found, (value, n) -> {span_struct})",
        gaps="split(text, rule.pattern, -1)",
        offsets=exclusive_scan(strides, "total + item"),
    )
    matches = let(
        f"IF(size(found) = 0, array(), {span_array})",
        found="regexp_extract_all(text, rule.pattern, 0)",
    )
    matches_by_rule = (
        f"transform(filter(array({rules}), rule -> rule.applies), rule -> {matches})"
    )
    return let(
        f"filter(flatten({matches_by_rule}), p -> p IS NOT NULL)",
        has_digit="text RLIKE '[0-9]'",
    )


def drop_nested_spans(spans: str) -> str:
    """Build an expression that sorts spans by start and drops uncertain spans nested in another.

    Among uncertain spans with identical bounds, the first in ``spans`` is kept.
    """
    sort_key = "struct(s.start, -s.end AS longest, NOT s.certain AS unsure, n AS place, s AS span)"
    filtered_spans = "filter(ordered, (s, n) -> s.certain OR s.end > reach[n])"
    return let(
        f"transform({filtered_spans}, s -> struct(s.start, s.end, s.kind, s.certain))",
        ordered=f"sort_array(transform({spans}, (s, n) -> {sort_key})).span",
        reach=exclusive_scan("ordered.end", "greatest(total, item)"),
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace each of a row's ``spans`` in ``text`` with a kind placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Texts without spans are unchanged.
    """

    def substring_expr(start: str, end: str) -> str:
        return f"array_join(slice(characters, {start} + 1, {end} - {start}), '')"

    redacted_segment = (
        f"{substring_expr('reach[n]', 's.start')} || '[' || upper(s.kind) || ']'"
    )
    redacted_text = let(
        f"array_join(transform(spans, (s, n) -> IF(s.start < reach[n], '', {redacted_segment})), '') || "
        + substring_expr("array_max(spans.end)", "size(characters)"),
        characters="split(text, '')",
        reach=exclusive_scan("spans.end", "greatest(total, item)"),
    )
    return documents.withColumn(
        "text", expr(f"IF(size(spans) = 0, text, {redacted_text})")
    )
