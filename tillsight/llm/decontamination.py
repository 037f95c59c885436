"""Detect benchmark contamination in a corpus by winnowing, using only built-in SQL functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps the minimum hash
of each sliding window, the rightmost on ties. Identical passages select the same hash, so joining
on these fingerprints finds every shared passage at least one window long, while looking up only
about two in seven positions. Each match is then expanded to its surrounding windows and verified
word for word.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.llm.documents import DOCUMENT_KEY, join_annotations
from tillsight.operators.joins import lookup
from tillsight.storage.scratch import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
WORDS = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', "
    rf"'{string.ascii_lowercase}'), r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0)"
)
WORD_COUNT = (
    r"regexp_count(coalesce(text, ''), r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)

# Texts are fingerprinted in overlapping blocks of this many words to limit row size.
_BLOCK_WORDS = 2048


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Add ``hit_words``, ``items`` and ``contaminated`` for the benchmark passages in each text.

    A window is ``window_size`` consecutive words of a benchmark item, or the whole item if it is
    shorter. ``hit_words`` lists the zero-based positions of the words covered by a matching window,
    and ``items`` lists the ``item_id`` of those windows as sorted, distinct strings. ``ngram_size``
    only affects performance.

    Null and empty texts have no words in either input. Items with a null id produce matches but are
    not listed, duplicate items count once, and duplicate documents get the same result. An empty
    benchmark matches nothing, and empty ``documents`` returns no rows.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_size))
    spans = sorted(
        {window_size, *(span for span, in windows.select("span").distinct().collect())}
    )
    fingerprint_index = materialize(
        _build_fingerprint_index(windows, spans, ngram_size)
    )

    fingerprints = _fingerprint_documents(documents, spans, ngram_size)
    candidates = (
        lookup(fingerprints, fingerprint_index, ["fingerprint"], spread_by=["key"])
        .selectExpr("*", "explode(offsets) AS offset")
        .filter("offset <= lead")
        .selectExpr(
            "key",
            "position - offset AS start",
            "concat_ws(' ', slice(context, lead - offset + 1, span)) AS phrase",
        )
    )
    matches = lookup(materialize(candidates), windows, ["phrase"], spread_by=["key"])
    annotations = matches.groupBy("key").agg(
        *aliased_exprs(
            runs="collect_set(struct(start, span))",
            items="sort_array(array_distinct(flatten(collect_set(items))))",
        )
    )
    covered = (
        "flatten(transform(runs, run -> sequence(run.start, run.start + run.span - 1)))"
    )
    return join_annotations(
        documents,
        DOCUMENT_KEY,
        materialize(
            annotations.selectExpr(
                "key", "items", f"array_distinct({covered}) AS covered"
            )
        ),
        hit_words="coalesce(sort_array(covered), array())",
        items="coalesce(items, array())",
        contaminated="covered IS NOT NULL",
    )


def _ngram_starts(length: int | str, step: int = 1) -> str:
    """Return a SQL expression for the start index of each ``length``-word n-gram in ``words``."""
    return f"IF(size(words) < {length}, array(), sequence(0, size(words) - {length}, {step}))"


def _ngram_hashes(length: int) -> str:
    ngram_words = comma_separated(f"words[i + {n}]" for n in range(length))
    return f"transform({_ngram_starts(length)}, i -> xxhash64({ngram_words}))"


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window as a ``phrase`` of ``span`` words, with its source ``items``."""
    span_expr = f"least(greatest(size(words), 1), {window_size})"
    phrases = f"transform({_ngram_starts('span')}, i -> concat_ws(' ', slice(words, i + 1, span)))"
    return (
        benchmark.selectExpr("string(item_id) AS item", f"{WORDS} AS words")
        .selectExpr("*", f"{span_expr} AS span")
        .selectExpr("item", "span", f"explode({phrases}) AS phrase")
        .groupBy("phrase", "span")
        .agg(*aliased_exprs(items="sort_array(collect_set(item))"))
    )


def _build_fingerprint_index(
    windows: DataFrame, spans: Sequence[int], ngram_size: int
) -> DataFrame:
    """Return one row per benchmark ``fingerprint``, with its ``offsets`` within its windows."""
    cases = " ".join(
        f"WHEN {span} THEN {_ngram_hashes(min(span, ngram_size))}" for span in spans
    )
    rightmost_min_index = (
        "size(grams) - array_position(reverse(grams), array_min(grams))"
    )
    return (
        windows.selectExpr("span", "split(phrase, ' ') AS words")
        .selectExpr("span", f"CASE span {cases} END AS grams")
        .groupBy(*aliased_exprs(fingerprint="xxhash64(span, array_min(grams))"))
        .agg(*aliased_exprs(offsets=f"collect_set(int({rightmost_min_index}))"))
    )


def _fingerprint_documents(
    documents: DataFrame, spans: Sequence[int], ngram_size: int
) -> DataFrame:
    """Return each text's fingerprints for every window size, with the surrounding words.

    ``context`` starts ``lead`` words before the hashed n-gram at ``position`` in the text.
    """
    block = f"struct(base, slice(words, base + 1, {_BLOCK_WORDS + max(spans) - 1}) AS words)"
    span_structs = comma_separated(
        f"struct({span} AS span, {max(span - ngram_size, 0)} AS slack, "
        f"{_ngram_hashes(min(span, ngram_size))} AS grams)"
        for span in spans
    )
    offsets = range(max(max(spans) - ngram_size, 1) + 1)
    window_hashes = [f"IF({n} <= slack, grams[i + {n}], NULL)" for n in offsets]
    argmin_cases = " ".join(
        f"WHEN {window_hashes[n]} THEN i + {n}" for n in reversed(offsets)
    )
    return (
        documents.selectExpr(f"{DOCUMENT_KEY} AS key", f"{WORDS} AS words")
        .selectExpr(
            "key",
            f"inline(transform({_ngram_starts(1, _BLOCK_WORDS)}, base -> {block}))",
        )
        .selectExpr("*", f"inline(array({span_structs}))")
        .selectExpr("*", f"explode({_ngram_starts('span')}) AS i")
        .selectExpr("*", f"least({comma_separated(window_hashes)}) AS smallest")
        # The selected n-gram changes only when the minimum hash enters or leaves the window.
        .filter(
            "IF(i = 0, true, grams[i + slack] = smallest OR grams[i - 1] < smallest)"
        )
        .selectExpr("*", f"CASE smallest {argmin_cases} END AS chosen")
        .selectExpr(
            "key",
            "span",
            "xxhash64(span, smallest) AS fingerprint",
            "base + chosen AS position",
            "least(chosen, slack) AS lead",
            "slice(words, greatest(chosen - slack, 0) + 1, span + slack) AS context",
        )
    )
