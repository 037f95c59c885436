"""Finding personal data with SQL functions alone.

Generous patterns propose overlapping spans. Those in a strict, checkable format are certain and
always reported. Boosted trees judge the others by their format and context, and a threshold per
kind, calibrated on examples that the trees have not seen, decides which of them are redacted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.expressions import double, comma_separated
from tillsight.llm import boosting
from tillsight.llm.spans import (
    CandidatePattern,
    let,
    drop_nested_spans,
    candidate_spans,
)

CERTAIN_KINDS = ("email", "ip", "card", "phone")

# Words that announce each kind of personal data.
CUES = {
    "email": ("email", "e-mail", "contact", "write to"),
    "ip": ("ip", "address", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer id"),
    "iban": ("iban", "bank account", "transfer to"),
    "birthdate": ("born", "birth", "dob", "geboren", "naissance", "nacimiento"),
}
# Words that announce a number which belongs to a thing rather than a person.
NEGATIVE_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "part",
    "total",
    "tracking",
)


def passes_luhn(digits: str) -> str:
    """Whether a string of digits ends in its Luhn check digit."""
    # Every second digit from the right is doubled, and the digits of the result are added.
    worth = "int(IF(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"
    worths = f"transform(split(reverse({digits}), ''), (digit, i) -> {worth})"
    return f"aggregate({worths}, 0, (luhn, worth) -> luhn + worth) % 10 = 0"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({] ?at ?[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)"
# Every form of ``_AT`` other than the sign itself holds this.
_SPELLED_AT = r"(?i)[ \[({]at[ \])}]"
_AREA_CODE = r"(?:\(\d{2,5}\) ?|\d{2,5}[ .-])"

# Possessive repeats and the look-behinds change no match. They keep Java's matcher from taking
# quadratic time, or overflowing its stack, on a very long run of letters or digits.
GENERATORS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        certain="true",
    ),
    CandidatePattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_digit",
        certain=rf"value RLIKE r'^{_OCTET}(?:\.{_OCTET}){{3}}$'",
    ),
    CandidatePattern(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "has_digit",
        certain=f"length({_DIGITS}) BETWEEN 14 AND 19 AND {passes_luhn(_DIGITS)}",
    ),
    CandidatePattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        certain=f"length({_DIGITS}) BETWEEN 10 AND 15",
    ),
    CandidatePattern(
        "email",
        rf"(?iU)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        f"contains(text, '@') OR text RLIKE r'{_SPELLED_AT}'",
    ),
    CandidatePattern(
        "ip",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b",
        "contains(text, ':')",
    ),
    CandidatePattern(
        "card", r"(?<!\d)\d{4}([ .-]?)\d{4}\1\d{4}\1\d{1,4}(?!\d)", "has_digit"
    ),
    CandidatePattern(
        "phone",
        rf"(?=[\d(])(?<!\d)(?:\d{{7,11}}|{_AREA_CODE}\d{{2,8}}(?:[ .-]\d{{2,4}}){{0,3}})\b",
        "has_digit",
    ),
    CandidatePattern("ssn", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)", "has_digit"),
    CandidatePattern(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b", "has_digit"
    ),
    CandidatePattern(
        "birthdate", r"(?<!\d)\d{1,4}([./-])\d\d?\1\d{2,4}(?!\d)", "has_digit"
    ),
)


def _preceded_by_cue(words: Sequence[str]) -> str:
    return rf"lower(c.before) RLIKE r'(?U)\b(?:{'|'.join(words)})\b\D*$'"


_MATCHING_CUE_CASES = " ".join(
    f"WHEN '{kind}' THEN {_preceded_by_cue(words)}" for kind, words in CUES.items()
)
# What the trees see of a candidate ``c`` and its ``digits``.
_FEATURES = (
    *(f"c.generator = {number}" for number in range(len(GENERATORS))),
    "length(c.value)",
    "length(digits)",
    "ascii(digits)",
    "regexp_count(c.value, '[0-9]+')",
    "length(regexp_extract(c.value, '[0-9]+', 0))",
    "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    *(f"length(c.value) - length(replace(c.value, '{mark}'))" for mark in " .-(:@"),
    f"length(digits) BETWEEN 12 AND 19 AND {passes_luhn('digits')}",
    r"c.before RLIKE r'(?:\w|\d[ .,/:-])\z'",
    r"c.after RLIKE r'^(?:\w|[.,/:-]\d)'",
    r"c.after RLIKE r'^ \d'",
    f"CASE c.kind {_MATCHING_CUE_CASES} END",
    _preceded_by_cue(NEGATIVE_CUES),
    # Unlike a bare "at" before a site's name, these spellings are rare in ordinary prose.
    r"c.value RLIKE r'(?i)@|[\[({] ?at ?[\])}]|[ \[({]dot[ \])}]'",
)
_FEATURE_ARRAY = let(
    f"array({comma_separated(f'int({feature})' for feature in _FEATURES)})",
    digits="regexp_replace(c.value, '[^0-9]', '')",
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, and for each kind the log-odds that a candidate must exceed."""

    trees: Sequence[boosting.Tree]
    thresholds: Mapping[str, float]


def fit_span_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Learn from texts whose personal data is listed in ``spans`` by ``start``, ``end``, ``kind``.

    At most ``max_candidates`` of their uncertain candidates are used, chosen by hash. Those of two
    thirds of the texts grow the trees. The others set each kind's threshold as low as ``precision``
    allows.
    """
    matches_span = "s.start = c.start AND s.end = c.end AND s.kind = c.kind"
    candidates = (
        examples.selectExpr(
            "text", "spans", f"explode({candidate_spans(GENERATORS)}) AS c"
        )
        .filter("NOT c.certain")
        .selectExpr(
            f"{_FEATURE_ARRAY} AS features",
            f"int(exists(spans, s -> {matches_span}) IS TRUE) AS label",
            "pmod(xxhash64(text), 3) = 0 AS held_out",
            "xxhash64(text, c.start, c.generator) AS draw",
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if all(candidate.held_out for candidate in candidates):
        raise ValueError("The examples hold too few uncertain candidates to learn from")
    rows, labels, held_out, _ = map(np.array, zip(*candidates))
    trees = boosting.fit_boosted_trees(rows[~held_out], labels[~held_out])

    odds = sum(tree.predict(rows) for tree in trees)
    kinds = np.array([g.kind for g in GENERATORS])[
        rows[:, : len(GENERATORS)].argmax(axis=1)
    ]
    unseen = {kind: held_out & (kinds == kind) for kind in CUES}
    return SpanModel(
        trees,
        {
            k: boosting.threshold_for_precision(precision, odds[n], labels[n])
            for k, n in unseen.items()
        },
    )


def with_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: ``start``, ``end``, ``kind`` and ``certain`` of the data in each whole text.

    ``spans.redact`` removes them. Each row is judged alone, without a shuffle, so repeats get the
    same spans. Null and empty texts have none, and no rows give no rows. Certain spans all stay,
    even where they overlap. Of uncertain ones with the same extent, the best scored stays.
    """
    odds = let(" + ".join(tree.sql("f") for tree in model.trees), f=_FEATURE_ARRAY)
    cuts = comma_separated(
        f"'{kind}', {double(cut)}" for kind, cut in model.thresholds.items()
    )
    shortfall = f"IF(c.certain, -1, map({cuts})[c.kind] - {odds})"
    for step in (
        candidate_spans(GENERATORS),
        f"transform(spans, c -> struct({shortfall} AS shortfall, c AS candidate))",
        drop_nested_spans(
            "sort_array(filter(spans, scored -> scored.shortfall < 0)).candidate"
        ),
    ):
        documents = documents.withColumn("spans", expr(step))
    return documents
