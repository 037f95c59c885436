"""Tests for PII and secret detection. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows
from tillsight.llm import jobs
from tillsight.llm.credentials import with_secrets
from tillsight.llm.personal_data import GENERATORS, fit_span_model, with_personal_data
from tillsight.llm.personal_examples import generate_synthetic_examples
from tillsight.llm.spans import candidate_spans, redact

ACCESS_ID = "AKIA" + "MADEUP0123456789"
BARE_TOKEN = "madeUpForTests0123456789/abcdEFGH"


def digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(match)))
    )
    return 14 <= len(digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_reference_spans(text: str | None, rules: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


@pytest.fixture(params=["personal", "secret"])
def scan(request, model):
    """Return a span detector and the reference rules for the spans it flags as ``certain``."""
    if request.param == "secret":
        return with_secrets, SECRET_RULES
    return lambda documents: with_personal_data(documents, model), PII_RULES


def redact_texts(spark, detector, input_texts) -> list[str]:
    redacted = redact(detector(texts(spark, enumerate(input_texts))))
    return [text for _, text in collect_sorted_rows(redacted, "doc_id", "text")]


def test_spans_flagged_certain_match_reference_rules(spark, scan):
    detector, rules = scan
    fragments = [
        *"..--  @+()=:'\"_é😀\n",
        "a",
        "b.c",
        "0",
        "12",
        "255",
        "256",
        "007",
        "1.2.3",
        "+1",
    ]
    fragments += [
        "4111111111111111",
        "202 555 0142",
        "ToKen",
        "api_key=",
        "abcdef012345",
        ACCESS_ID,
    ]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.choice([5, 40, 900]))))
        for n in range(200)
    ]
    annotated = detector(
        with_conflicting_columns(texts(spark, rows + make_edge_case_rows()), "spans")
    )
    results, seen_kinds = annotated.collect(), set()
    for row in results:
        certain_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ]
        assert sorted(certain_spans) == sorted(find_reference_spans(row.text, rules))
        seen_kinds |= {span[0] for span in certain_spans}
    assert seen_kinds == set(rules) and len(results) == len(
        rows + make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(annotated)
    assert not re.search("Python|Arrow|Pandas", physical_plan(annotated))
    assert detector(texts(spark, [])).isEmpty()


def test_handles_long_repetitive_text_and_many_matches(spark, scan):
    repetitive_texts = [
        "a" * 100_000 + " @",
        "1" * 100_000,
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
    ]
    many_matches = f"é a@example.org user=bob {ACCESS_ID}\n" * 3000
    span_counts = scan[0](
        texts(spark, enumerate([*repetitive_texts, many_matches]))
    ).selectExpr("doc_id", "size(spans)")
    assert collect_sorted_rows(span_counts)[-1][1] in (3000, 6000)


@pytest.mark.parametrize(
    ("job", "rules"),
    [(jobs.personal_data_report, PII_RULES), (jobs.secret_report, SECRET_RULES)],
)
def test_reports_match_reference_spans(spark, medium_dir, job, rules):
    documents = collect_sorted_rows(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    for (doc_id, text), row in zip(
        documents, collect_sorted_rows(job(spark, medium_dir)), strict=True
    ):
        spans = find_reference_spans(text, rules)
        labels = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        )
        assert [label for label in row[-1].split(",") if label in labels] == labels
        assert labels or not row[-1]


def test_ambiguous_pii_is_classified_by_context(spark, model):
    cases = {
        "😀 call 555-0142 today": "😀 call [PHONE] today",
        "order 555-0142 shipped": None,
        "reach (202) 555-0199.": "reach [PHONE].",
        "bob [at] example [dot] org wrote": "[EMAIL] wrote",
        "zoë.x@example.org": "[EMAIL]",
        "card 4111 1111 1111 1111 12/30": "card [CARD] 12/30",
        "my card is 1234567890123456": "my card is [CARD]",
        "about 1234567890123456 grains": None,
        "born 12/03/1980": "born [BIRTHDATE]",
        "we met 12/03/1980 at 12:30:55": None,
        "ssn 000-12-3456": "ssn [SSN]",
        "from 2001:db8:85a3:0:0:8a2e:370:7334 again": "from [IP] again",
    }
    actual = redact_texts(
        spark, lambda documents: with_personal_data(documents, model), cases
    )
    assert actual == [expected or text for text, expected in cases.items()]


def test_candidate_spans_cover_all_email_obfuscations(spark):
    # Synthetic email addresses; each one is the entire text of its document.
    templates = ["[%s]", "[ %s ]", "(%s)", "( %s)", "{%s}", " {%s } ", " %s "]
    at_variants = [
        " @ ",
        *(
            template % word
            for template in templates
            for word in ("at", "At", "aT", "AT")
        ),
    ]
    addresses = [
        f"bob{at}example{dot}org"
        for at in at_variants
        for dot in (".", " [dot] ", " Dot ")
    ]
    documents = texts(spark, enumerate(addresses))
    candidates = documents.selectExpr(
        "doc_id", f"inline({candidate_spans(GENERATORS)})"
    )
    assert collect_sorted_rows(candidates, "doc_id", "value") == list(
        enumerate(addresses)
    )


def test_redacts_obfuscated_emails_but_not_prose(spark, model):
    # Synthetic email addresses and sentences.
    addresses = [
        "bob at example [dot] org",
        "bob [ at ] example.org",
        "bob {AT} example.org",
    ]
    addresses += ["bob(At)example.org"]
    prose = [
        "hosted at www.example.org.",
        "we meet at 10.30 today",
        "look at setup.py first",
    ]
    actual = redact_texts(
        spark, lambda documents: with_personal_data(documents, model), addresses + prose
    )
    assert actual == ["[EMAIL]"] * len(addresses) + prose


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = (
        with_personal_data(examples, model)
        .where("NOT exists(spans, s -> s.certain)")
        .collect()
    )
    predicted = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.spans}
    truth = {(n, *span) for n, row in enumerate(rows) for span in row.truth}
    assert (
        len(predicted & truth) >= 0.95 * len(predicted)
        and len(predicted & truth) >= 0.9 * len(truth) > 100
    )


def test_partial_credentials_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        "user=bob\npwd=x!y9\nhost=db.example.org": "[ACCOUNT]\n[PASSPHRASE]\n[ENDPOINT]",
        "pg://bob:madeup@db.example.org:5432/x": "pg://[ACCOUNT]:[PASSPHRASE]@[ENDPOINT]/x",
        f"{ACCESS_ID},{BARE_TOKEN}": "[ACCESS],[TOKEN]",
        f"{BARE_TOKEN}{' ' * 200}{ACCESS_ID}": f"[TOKEN]{' ' * 200}[ACCESS]",
        f"{BARE_TOKEN}{' ' * 201}{ACCESS_ID}": f"{BARE_TOKEN}{' ' * 201}[ACCESS]",
        f"{ACCESS_ID}\n \n{BARE_TOKEN}": f"[ACCESS]\n \n{BARE_TOKEN}",
        "user=bob\n[other]\npwd=x!y9": None,
        "user=bob login=eve host=example.org": None,
        "user=bob pwd=${PLACEHOLDER}": None,
        f"https://example.org/?page={BARE_TOKEN}": None,
        BARE_TOKEN: None,
        None: None,
    }
    actual = redact_texts(spark, with_secrets, cases)
    assert actual == [expected or text for text, expected in cases.items()]


def test_detects_url_credentials_of_any_length(spark):
    # Synthetic logins; some usernames and passwords are far longer than a match's context window.
    logins = [
        f"{'u' * user_len}:{'p' * password_len}"
        for user_len in (3, 29, 36, 5000)
        for password_len in (6, 31, 5000)
    ]
    cases = {
        f"😀 pg://{login}@db.example.org:5432/x": "😀 pg://[ACCOUNT]:[PASSPHRASE]@[ENDPOINT]/x"
        for login in [*logins, "bob:made:up"]
    }
    cases |= {
        "redis://:madeup@db.example.org": "redis://:[PASSPHRASE]@[ENDPOINT]",
        f"pg://{logins[-1]}@example.org,"
        * 2: "pg://[ACCOUNT]:[PASSPHRASE]@[ENDPOINT],"
        * 2,
        "ssh://bob@example.org": None,
        "://" + ":" * 100_000 + " @": None,
    }
    actual = redact_texts(spark, with_secrets, cases)
    assert actual == [expected or text for text, expected in cases.items()]
