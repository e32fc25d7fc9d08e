"""Test PII detection against a reference regex scan. All addresses and numbers are synthetic."""

import random
import re

from poolsight.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_native_plan,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
FRAGMENTS = [
    *(
        "a.b@x.example",
        "@",
        "a@b",
        "x-y",
        ".org",
        "%_",
        "10.0.0.1",
        "256.1.1.1",
        "1.2.3",
        "0001",
    ),
    *(
        CARD,
        "4111111111111112",
        "4222222222222",
        "+1 (555) 010-0199",
        "+12345678",
        "+",
        "7",
        "42",
    ),
    *(" ", " ", " ", ".", "-", "(", ")", "\n", "é", "\N{GRINNING FACE}", "٣", "word"),
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def spans_by_scanning(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    spans_by_id = collect_by_id(
        find_personal_data(make_documents_df(spark, texts)), "spans"
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_spans_match_regex_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)]
    texts += [*EDGE_CASE_TEXTS[:13], " é ".join(texts[:1500])]
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_RULES]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == list(map(spans_by_scanning, texts))
    assert {span[0] for span in actual[-1]} == set(REFERENCE_RULES)


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 10**6,
        "1 " * 10**6,
        "a" * 10**6 + "@",
        "a@b" + ".c" * 10**5,
        "+1" + " " * 10**6,
    ]
    actual = [[span[:3] for span in spans] for spans in collect_spans(spark, texts)]
    assert actual == [[], [], [], [("email", 0, 200_003)], []]


def test_validates_checksums_and_adjusts_score_by_context_words(spark):
    expected = {
        IBAN: [("iban", 0.9)],
        IBAN.replace("82", "83"): [],
        CARD: [("card", 0.8)],
        f"paid by Card {CARD}": [("card", 1.0)],
        f"{CARD} is the tracking code": [("card", 0.6)],
        f"card {'far away ' * 9}{CARD}": [("card", 0.8)],
        "part 123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 0.65)],
        "SSN: 666-45-6789": [],
        "routing 123456780": [("routing", 0.55)],
        "routing 123456781": [],
    }
    actual = [
        [(s.kind, s.score) for s in spans]
        for spans in collect_spans(spark, list(expected))
    ]
    assert actual == list(expected.values())


def test_masking_replaces_spans_and_merges_overlaps(spark):
    expected = {
        f"é\N{ROCKET} a@b.example, 10.0.0.1;{CARD}": "é\N{ROCKET} <EMAIL>, <IP>;<CARD>",
        "me@10.0.0.1.example wrote": "<EMAIL> wrote",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    masked_df = mask_personal_data(
        with_conflicting_columns(make_documents_df(spark, list(expected)))
    )
    assert collect_by_id(masked_df, "text") == dict(enumerate(expected.values()))
    assert_conflicting_columns_preserved(masked_df)


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, ["10.0.0.1"] * 3, [1, 1, None]).selectExpr(
        "*", "'old' AS spans"
    )
    spans_df = find_personal_data(docs_df)
    assert collect_sorted_rows(spans_df, "doc_id", "spans.kind") == [
        (1, ["ip"]),
        (1, ["ip"]),
        (None, ["ip"]),
    ]
    assert_native_plan(spans_df)
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
