"""Detect and mask personal data (PII) in text using only built-in DataFrame functions.

For each PII type, a regular expression finds leftmost, non-overlapping candidate spans. A validator
(a checksum where the format has one) accepts or rejects each candidate. Context words just before
and after a span then raise or lower its score. No shuffle is needed, and the runtime is close to
linear in the text length regardless of the number of spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.25
CONTEXT_PENALTY = 0.2

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def passes_luhn(candidate: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        _array_sum(transform(reverse(_extract_digits(candidate)), weight_digit)) % 10
        == 0
    )


def passes_mod_97(candidate: Column) -> Column:
    """Check whether an IBAN has a plausible length and valid check digits (ISO 7064, MOD 97-10)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(candidate, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def passes_routing_check(candidate: Column) -> Column:
    """Check whether the digits pass the US bank routing number checksum (weights 3, 7, 1)."""
    weights = array(lit(3), lit(7), lit(1))
    weighted_digits = transform(
        _extract_digits(candidate), lambda digit, index: digit * weights[index % 3]
    )
    return _array_sum(weighted_digits) % 10 == 0


def _has_valid_octets(candidate: Column) -> Column:
    return forall(
        split(candidate, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_phone_length(candidate: Column) -> Column:
    return regexp_count(candidate, lit("[0-9]")).between(9, 15)


def _is_valid_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(?:000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Attributes:
        kind: the name of the PII type.
        trigger: a cheap prefilter regex. It must match every text that `pattern` matches, because
            all other texts are skipped.
        pattern: the Java regex that finds candidate spans. It must not match the empty string.
        score: the base score of a validated span, before context adjustments.
        validator: an optional check that each candidate must pass.
        for_words, against_words: context words that raise and lower the score, respectively.
    """

    kind: str
    trigger: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] | None = None
    for_words: tuple[str, ...] = ()
    against_words: tuple[str, ...] = ()


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
EMAIL = Recognizer(
    "email",
    trigger="@",
    pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    score=0.9,
    for_words=("email", "mail", "contact", "write"),
)
IP = Recognizer(
    "ip",
    trigger="[0-9]",
    pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    score=0.7,
    validator=_has_valid_octets,
    for_words=("ip", "address", "host", "server", "client"),
    against_words=("version", "release", "build", "section"),
)
CARD = Recognizer(
    "card",
    trigger="[0-9]",
    # A complete sequence of 13 to 19 digits, optionally separated by single spaces or dashes.
    pattern=r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    score=0.8,
    validator=passes_luhn,
    for_words=("card", "credit", "debit", "visa", "mastercard", "payment"),
    against_words=("order", "invoice", "tracking", "isbn", "serial"),
)
PHONE = Recognizer(
    "phone",
    trigger=r"\+",
    pattern=r"\+[0-9][ ().0-9-]+[0-9]",
    score=0.7,
    validator=_has_phone_length,
    for_words=("phone", "telephone", "tel", "call", "mobile", "fax"),
    against_words=("total", "sum", "balance"),
)
IBAN = Recognizer(
    "iban",
    trigger="[0-9]",
    pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    score=0.9,
    validator=passes_mod_97,
    for_words=("iban", "account", "bank", "transfer"),
)
# SSN and ROUTING are prone to false positives, so they need a context word to reach MIN_SCORE.
SSN = Recognizer(
    "ssn",
    trigger="[0-9]",
    pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    score=0.4,
    validator=_is_valid_ssn,
    for_words=("ssn", "social security", "taxpayer"),
)
ROUTING = Recognizer(
    "routing",
    trigger="[0-9]",
    pattern=r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
    score=0.3,
    validator=passes_routing_check,
    for_words=("routing", "aba", "transit"),
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SSN, ROUTING)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column of PII matches that score at least `min_score`.

    Each span has a `kind`, `start`, `end` and `score`. Offsets are zero-based, end-exclusive and
    measured in code points. Spans are ordered by recognizer and then by start, and spans of
    different kinds may overlap. A null or empty text has no spans. Rows are processed independently,
    so duplicate rows and other columns pass through. An existing `spans` column is overwritten.
    """
    return docs.withColumn("spans", _find_all_spans(recognizers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder, labelled with the first span's kind. Null
    text stays null, and all other columns are unchanged.
    """

    def apply_masks(
        spans: Column, characters: Column, running_max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
            prefix = array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            mask = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(span["start"] >= prev_end, concat(prefix, mask))

        tail = substr("text", element_at(running_max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    def mask_text(spans: Column) -> Column:
        mask_args = [spans, split("text", ""), _prefix_scan(spans["end"], greatest)]
        return when(size(spans) > 0, _bind_once(mask_args, apply_masks)).otherwise(
            col("text")
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    sorted_spans = sort_array(
        transform(_find_all_spans(recognizers, min_score), to_sort_key)
    )
    return docs.withColumn("text", _bind_once([sorted_spans], mask_text))


def _find_all_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    empty_spans = array().cast(_SPANS_SCHEMA)
    span_arrays = (
        coalesce(_find_spans(col("text"), recognizer), empty_spans)
        for recognizer in recognizers
    )
    return F.filter(
        concat(empty_spans, *span_arrays), lambda span: span["score"] >= min_score
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated spans for one recognizer, or null if there are no candidates.

    Spark has no function that returns the offsets of all matches, so they are derived from the
    lengths of the matches and of the gaps between them. The gaps also provide the scoring context.
    """

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, index: Column) -> Column:
                is_valid = (
                    recognizer.validator(match) if recognizer.validator else lit(True)
                )
                span = struct(
                    lit(recognizer.kind).alias("kind"),
                    (ends[index] - length(match)).alias("start"),
                    ends[index].alias("end"),
                    _score_span(recognizer, gaps[index], gaps[index + 1]).alias(
                        "score"
                    ),
                )
                return when(is_valid, span)

            return array_compact(transform(matches, build_span))

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return _bind_once([_prefix_scan(segment_lengths, add)], build_spans)

    def process_matches(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(size(matches) > 0, _bind_once([matches, gaps], locate_spans))

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.rlike(recognizer.trigger), _bind_once([matches], process_matches))


def _score_span(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a span from the text on either side, up to the adjacent candidates of the same kind."""
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws("\n", right(before, window_size), left(after, window_size))
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.for_words, CONTEXT_BONUS),
        (recognizer.against_words, -CONTEXT_PENALTY),
    ):
        if words:
            keyword_pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
            score += when(context.rlike(keyword_pattern), adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)


def _bind_once(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Evaluate `values` once and pass them to `body`.

    Spark would otherwise re-evaluate them for every element of an array that `body` iterates over.
    """
    names = [f"value_{index}" for index in range(len(values))]
    bindings = struct(*(value.alias(name) for value, name in zip(values, names)))
    return transform(
        array(bindings), lambda bound: body(*(bound[name] for name in names))
    )[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in log2(n) stride-doubling passes."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, apply_pass
        )

    return _bind_once([values.cast("array<int>")], scan)


def _extract_digits(candidate: Column) -> Column:
    return regexp_extract_all(candidate, lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
