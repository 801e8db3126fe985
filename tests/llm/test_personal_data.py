"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

from leafmill.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tests.comparing import collect_sorted
from tests.llm import by_hand


def found(texts, *samples: str) -> list[list[tuple]]:
    """Return the (kind, text, score) of every PII span detected in each sample."""
    rows = collect_sorted(
        find_personal_data(texts(list(enumerate(samples)))), "doc_id", "text", "spans"
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in spans]
        for _, text, spans in rows
    ]


def test_base_recognizer_spans_match_reference_regexes(texts, prose, odd_rows):
    fragments = [
        *"0123456789..  --@+()_a😀\n",
        "4111 1111 1111 1111",
        "1.2.3.",
        "255",
        "@b.c",
        "+1 555 01",
    ]
    samples = ["".join(prose.random.choices(fragments, k=n % 60)) for n in range(1500)]
    samples += [
        "a@b.c_d@e.f",
        "1.2.3.256.1.2.3",
        "0000000000001.2.3.4",
        "😀 10.0.0.1, " * 5000,
    ]
    rows = [*enumerate(samples), *odd_rows]
    for _, text, spans, _ in find_personal_data(
        texts(rows), BASE_RECOGNIZERS
    ).collect():
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == by_hand.base_pii_spans(text)


def test_long_repetitive_inputs_do_not_overflow_or_hang(texts):
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @ (",
        "+1" + "-" * 300_000,
        ":a" * 99_999,
    ]
    long_email = "x@a" + ".a" * 100_000
    assert found(texts, *repetitive_texts, long_email) == [[]] * 5 + [
        [("email", long_email, 0.65)]
    ]


def test_spans_are_validated_by_checksum(texts):
    valid = [
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "4111-1111-1111-1111",
    ]
    invalid = [
        "DE88370400440532013000",
        "4111-1111-1111-1112",
        "000-12-3456",
        "12:30:45",
    ]
    kinds = [[kind for kind, _, _ in spans] for spans in found(texts, *valid, *invalid)]
    assert kinds == [["iban"], ["iban"], ["card"], [], [], [], []]


def test_context_words_adjust_confidence_score(texts):
    expected_by_text = {
        "Call (202) 555-0100.": [("national_phone", "(202) 555-0100", 0.65)],
        "Recall (202) 555-0100.": [],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 0.95)],
        "078-05-1120 is my SSN": [("ssn", "078-05-1120", 0.85)],
        "part 078-05-1120": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.25)],
        'password = "madeup0value123"': [("credential", "madeup0value123", 0.65)],
        'checksum = "madeup0value123"': [],
        "host 2001:db8::1": [("ipv6", "2001:db8::1", 0.9)],
        "kim [at] invalid [dot] test": [
            ("spelled_email", "kim [at] invalid [dot] test", 0.55)
        ],
    }
    assert found(texts, *expected_by_text) == list(expected_by_text.values())


def test_overlapping_spans_are_redacted_together(texts):
    rows = [(1, "é😀 a@1.2.3.4.org, 9.9.9.9!"), (2, "nothing"), (3, None)]
    assert collect_sorted(
        find_personal_data(texts(rows)), "doc_id", "redacted_text"
    ) == [
        (1, "é😀 [EMAIL], [IP]!"),
        (2, "nothing"),
        (3, None),
    ]
