"""Detect secrets by linking the parts of a credential, using only built-in SQL functions.

A credential usually consists of an account, a secret and an endpoint. High-confidence matches are
always reported. Others, such as a user name, a random-looking token or a host, are harmless alone.
These are reported only when a complementary match is nearby in the same *scope*: a block of text
with no blank line or ``[section]`` heading.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.llm.documents import DOCUMENT_KEY, join_annotations
from tillsight.llm.spans import (
    SPANS_TYPE,
    CandidatePattern,
    let,
    drop_nested_spans,
    exclusive_scan,
    candidate_spans,
)
from tillsight.storage.scratch import materialize

CERTAIN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_OPERATOR = r"[\x22\x27]? *+[:=] *+[\x22\x27]?"
_HAS_ASSIGNMENT = "contains(text, '=') OR contains(text, ':')"
_HAS_URL = "contains(text, '://')"
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_LOOKS_RANDOM = (
    "value RLIKE '[0-9]' AND value RLIKE '[a-z]' AND value RLIKE '[A-Z]' "
    "AND size(array_distinct(split(value, ''))) >= 12"
)

GENERATORS = (
    CandidatePattern(
        "assign",
        _ASSIGNMENT,
        _HAS_ASSIGNMENT,
        certain="true",
        plausible=f"length(regexp_extract(value, r'{_ASSIGNMENT}', 1)) >= 6",
    ),
    CandidatePattern(
        "access", "AKIA[A-Z0-9]{16,}", "contains(text, 'AKIA')", certain="true"
    ),
    CandidatePattern("hex", "[0-9a-f]{24,}", certain="true"),
    CandidatePattern("account", r"ASIA[A-Z0-9]{16}\b", "contains(text, 'ASIA')"),
    CandidatePattern(
        "account",
        r"(?i)(?<![a-z])(?:user|uid|login|(?:user|client|app|account|key)[_ -]?(?:id|sid|name))"
        rf"{_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}",
        _HAS_ASSIGNMENT,
    ),
    CandidatePattern("account", r"(?<=://)[^\s/:@]++(?=:[^\s/@]++@)", _HAS_URL),
    CandidatePattern(
        "passphrase",
        r"(?i)(?<![a-z])(?:pwd|pass(?:word|wd|phrase)?|secret|auth|(?:account|access)?key)"
        rf"{_ASSIGNMENT_OPERATOR}[^\s\x22\x27;,]{{4,}}",
        _HAS_ASSIGNMENT,
        plausible=rf"value NOT RLIKE r'^\w+{_ASSIGNMENT_OPERATOR}(?:[<$%{{]|\*+$)'",
    ),
    CandidatePattern(
        "passphrase",
        r"://[^\s/:@]*+:[^\s/@]++(?=@)",
        _HAS_URL,
        lead="locate(':', value, 2)",
    ),
    CandidatePattern(
        "token", r"[\w+/-]{20,}+={0,2}", "has_digit", plausible=_LOOKS_RANDOM
    ),
    CandidatePattern(
        "endpoint", r"\b[a-z][a-z0-9+]{1,15}://[\w.-]++(?::\d++)?+(?![:@])", _HAS_URL
    ),
    # Anchor at a word start or the previous match's end to stay linear on long runs of colons.
    CandidatePattern(
        "endpoint",
        r"(?:\G|(?<!\S))[^\s:]*+:\S+?@[\w.-]++(?::\d++)?",
        f"{_HAS_URL} AND contains(text, '@')",
        lead="length(value) - length(substring_index(value, '@', -1))",
    ),
    CandidatePattern(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.-]++(?::\d++)?+(?!:)",
        _HAS_ASSIGNMENT,
    ),
)
_SCOPE_END = CandidatePattern(
    "scope", r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\][ \t\r]*+\n)"
)

# Maps each uncertain kind to the kinds that confirm it as part of a credential. A bare token
# requires an account, because URLs often contain random-looking strings.
COMPLEMENTARY_KINDS = {
    "account": ("assign", "hex", "passphrase", "token"),
    "passphrase": ("access", "account", "endpoint"),
    "token": ("access", "account"),
    "endpoint": ("assign", "access", "passphrase"),
}


def with_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``spans`` with the ``start``, ``end``, ``kind`` and ``certain`` flag of each secret.

    The full text is scanned; use ``spans.redact`` to remove the matches. Candidates are linked if
    they are at most ``reach`` characters apart and do not overlap. Spans marked ``certain`` are
    always kept, even if they overlap. Null and empty texts have no spans, duplicate rows get the
    same spans, and empty input returns no rows.
    """
    matches = documents.selectExpr(
        f"{DOCUMENT_KEY} AS key", f"inline({_scoped_candidates_expr()})"
    )
    candidates = materialize(matches.distinct())
    confirmed = candidates.filter("certain").unionByName(
        _find_linked_candidates(candidates, reach)
    )
    spans = confirmed.groupBy("key").agg(
        *aliased_exprs(
            found="sort_array(collect_set(struct(start, end, kind, certain)))"
        )
    )
    annotations = materialize(
        spans.selectExpr("key", f"{drop_nested_spans('found')} AS found")
    )
    return join_annotations(
        documents,
        DOCUMENT_KEY,
        annotations,
        spans=f"coalesce(found, CAST(array() AS {SPANS_TYPE}))",
    )


def _scoped_candidates_expr() -> str:
    """Return a SQL expression for a text's candidate spans, each tagged with its scope index."""
    scoped_span = "struct(scopes[n] AS scope, m.start, m.end, m.kind, m.certain)"
    return let(
        f"filter(transform(marks, (m, n) -> {scoped_span}), m -> m.kind <> 'scope')",
        parts=candidate_spans(GENERATORS),
        marks=f"IF(size(parts) < 2, parts, sort_array(concat(parts, {candidate_spans([_SCOPE_END])})))",
        scopes=exclusive_scan(
            "transform(marks, m -> int(m.kind = 'scope'))", "total + item"
        ),
    )


def _find_linked_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return uncertain candidates that have a complementary match within ``reach`` characters.

    The result may contain duplicates. The range join runs as an equi-join on offset buckets of
    ``reach + 1`` characters. Each bucket holds only a few candidates, so even a text full of
    credentials has no hot key.
    """

    def explode_buckets(start: str, end: str) -> str:
        return f"explode(sequence(({start}) DIV {reach + 1}, ({end}) DIV {reach + 1})) AS stretch"

    map_args = comma_separated(
        f"'{kind}', array{kinds}" for kind, kinds in COMPLEMENTARY_KINDS.items()
    )
    uncertain = (
        candidates.filter("NOT certain")
        .selectExpr("*", f"map({map_args})[kind] AS wanted")
        .selectExpr("*", explode_buckets(f"start - {reach}", f"end + {reach}"))
    )
    bucketed = candidates.selectExpr("*", explode_buckets("start", "end"))
    join_condition = expr(
        "s.key = o.key AND s.scope = o.scope AND s.stretch = o.stretch "
        "AND array_contains(s.wanted, o.kind) "
        f"AND greatest(o.start - s.end, s.start - o.end) BETWEEN 0 AND {reach}"
    )
    linked = uncertain.alias("s").join(bucketed.alias("o"), join_condition, "left_semi")
    return linked.select(candidates.columns)
