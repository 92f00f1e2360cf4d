"""Test PII seed spans against reference regexes, and bootstrapping on synthetic contexts. All identifiers are fake."""

import random
import re
from collections import defaultdict

from tablemill.llm.personal_data import PII_KINDS, BootstrapConfig, find_personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows
from tests.support import assert_rows, to_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEED_SPANS_EXPR = (
    "transform(filter(spans, s -> s.is_seed), s -> struct(s.kind, s.start, s.end))"
)


def passes(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def expected_seeds(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [(kind, *match.span()) for kind, match in matches if passes(kind, match[0])]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def collect_discovered_spans(documents, texts, **config_overrides):
    result_rows = find_personal_data(
        documents(make_document_rows(texts)), BootstrapConfig(**config_overrides)
    ).collect()
    return {
        (row.text[span.start : span.end], span.kind)
        for row in result_rows
        for span in row.spans
        if not span.is_seed
    }


def test_seed_spans_match_reference_patterns(documents):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "😀",
        "\n",
        "10.0.0.255",
        "256",
        "007",
        "(",
        ")",
        "x",
        "1",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199", "+378282246310005"]
    rng = random.Random(0)
    rows = make_document_rows(
        ["".join(rng.choices(fragments, k=12)) for _ in range(1500)] + ["a@b.c_d@e.f"]
    )
    rows += (
        rows[:3]
        + EDGE_CASE_ROWS
        + [(None, "a@b.c", None, None), (0, "é 1.2.3.4", None, None)]
    )
    result_df = find_personal_data(documents(rows))
    assert_rows(
        result_df.selectExpr("doc_id", SEED_SPANS_EXPR),
        [(row[0], expected_seeds(row[1])) for row in rows],
    )


def test_handles_long_runs_and_many_matches(documents):
    texts = [
        "a" * 500_000 + " x@y.z",
        "1" * 300_000,
        "1 " * 200_000 + "1x",
        "a@b" + ".c" * 100_000,
    ]
    texts.append("1.2.3.4 , " * 20_000)
    result_df = find_personal_data(documents(make_document_rows(texts))).selectExpr(
        "doc_id", "size(spans)", "array_max(spans.end)"
    )
    assert to_sorted_rows(result_df) == [
        (0, 1, 500_006),
        (1, 0, None),
        (2, 0, None),
        (3, 1, 200_003),
        (4, 20_000, 199_997),
    ]


PHONE_TEXTS = [f"please call me on +1 (555) 010-01{i:02d} today" for i in range(60)]
LOCAL_NUMBERS = [f"555-01{i:02d}" for i in range(14)]
LOCAL_NUMBER_TEXTS = [
    f"{context} {number} today"
    for number in LOCAL_NUMBERS
    for context in ("call me on", "or fax:")
]
FAX_TEXTS = [f"or fax: +1 (555) 010-02{i:02d} today" for i in range(8)]


def test_discovers_new_identifier_formats_from_seed_contexts(
    documents, without_broadcasts
):
    email_texts = [f"write to user{i}@example.org" for i in range(20)] + [
        "write to jo [at] example [dot] org"
    ]
    non_pii_texts = [f"part number 77-{i}-123456" for i in range(9)] + [
        "call me on 2031-05-17",
        "call me on 999.1.2.3",
    ]
    discovered = collect_discovered_spans(
        documents,
        PHONE_TEXTS
        + email_texts
        + non_pii_texts
        + ["Call me on 555-0142.", "nothing here"],
    )
    assert discovered == {("555-0142", "phone"), ("jo [at] example [dot] org", "email")}


def test_later_rounds_bootstrap_from_earlier_discoveries(documents):
    texts = PHONE_TEXTS + LOCAL_NUMBER_TEXTS + FAX_TEXTS + ["or fax: 020 7946 0000"]
    assert {
        value for value, _ in collect_discovered_spans(documents, texts, max_rounds=1)
    } == set(LOCAL_NUMBERS)
    assert {value for value, _ in collect_discovered_spans(documents, texts)} == {
        *LOCAL_NUMBERS,
        "020 7946 0000",
    }


def reference_confidences(mentions):
    """Return each local number's converged confidence, in percent, given (preceding word, number) pairs."""
    numbers_by_context, confidences = defaultdict(set), {}
    for word, number in mentions:
        numbers_by_context[word].add(number)
    while True:
        updated = {}
        for numbers in numbers_by_context.values():
            context_confidence = sum(
                100 if phone[0] == "+" else confidences.get(phone, 0)
                for phone in numbers
            ) // (len(numbers) + 2)
            updated |= {
                phone: max(context_confidence, updated.get(phone, 0))
                for phone in numbers
                if context_confidence >= 70
            }
        if updated == confidences:
            return {
                number: confidence
                for number, confidence in confidences.items()
                if number[0] != "+"
            }
        confidences = updated


def test_iterates_until_confidences_converge_even_if_identifier_count_is_stable(
    documents,
):
    seeds = [
        ("ring" if i < 15 else "dial", f"+1 (555) 010-03{i:02d}") for i in range(21)
    ]
    mentions = (
        seeds
        + [(word, number) for word in ("ring", "dial") for number in LOCAL_NUMBERS[:4]]
        + [("dial", LOCAL_NUMBERS[4])]
    )
    result_df = find_personal_data(
        documents(
            make_document_rows(
                [
                    " ".join(mention)
                    for mention in mentions + [("part", LOCAL_NUMBERS[5])]
                ]
            )
        )
    )
    spans = [
        (row.text[span.start : span.end], span.confidence)
        for row in result_df.collect()
        for span in row.spans
    ]
    confidences = {
        number: round(100 * confidence)
        for number, confidence in spans
        if number[0] != "+"
    }
    assert confidences == reference_confidences(mentions) and set(confidences) == set(
        LOCAL_NUMBERS[:5]
    )


# Fake credentials, for testing only.
FAKE_ACCESS_KEYS = [f"AKIAMADEUPFORATEST{letter * 2}" for letter in "ABCDEFGHIJKLMNOP"]
CREDENTIAL_TEXTS = [f"sign in with {key}" for key in FAKE_ACCESS_KEYS] + [
    'TOKEN = "madeup0123456789"',
    "sign in with made-up-77",
]


def test_bootstraps_new_identifiers_from_credentials(documents):
    non_pii_texts = [
        "a token gesture",
        "the secret ingredients",
        "commit 0123abcd4567ef89",
        "password 2031-05-17",
    ]
    discovered = collect_discovered_spans(
        documents, CREDENTIAL_TEXTS + non_pii_texts + [f"{FAKE_ACCESS_KEYS[0]}S"]
    )
    assert discovered == {
        (value, "identifier")
        for value in (*FAKE_ACCESS_KEYS, "madeup0123456789", "made-up-77")
    }


def test_downweights_keyword_that_mostly_precedes_dates(documents):
    texts = [f"top secret 2031-05-{day}" for day in range(10, 20)] + [
        "secret plan-0042-b",
        "bearer madeup-0042-c",
    ]
    assert collect_discovered_spans(documents, texts) == {
        ("madeup-0042-c", "identifier")
    }


def test_credential_bootstrapping_can_be_disabled(documents):
    assert (
        collect_discovered_spans(documents, CREDENTIAL_TEXTS, start_confidence=0.0)
        == set()
    )


def test_duplicate_texts_do_not_create_context_pattern(documents):
    assert (
        collect_discovered_spans(
            documents, PHONE_TEXTS[:1] * 50 + ["call me on 555-0142"]
        )
        == set()
    )


def test_empty_input_returns_no_rows(documents):
    assert find_personal_data(documents([])).collect() == []
