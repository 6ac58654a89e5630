"""Detect and mask PII using only Spark built-in functions, without a shuffle.

A regex finds candidate spans as its leftmost non-overlapping matches. A validator, such as the Luhn
or mod-97 checksum, accepts or rejects each one; substrings of a rejected match are not retried.
A valid span starts at its recognizer's base score. Nearby context keywords raise the score, and
keywords that indicate a non-PII number lower it. Spans scoring at least `min_score` are reported.
Email and IP addresses, long card numbers and international phone numbers score high enough to meet
the default threshold in any context.

Offsets are zero-based code point positions with exclusive ends. Null text has no spans. Rows are
processed independently, so null ids, duplicate rows and empty tables need no special handling.
Spans of different kinds may overlap. The output column is overwritten if it already exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import evaluate_once
from tallyspark.llm import checksums

MIN_SCORE = 50
CONTEXT_CHARS = 40
CONTEXT_BONUS = 35
CONTEXT_PENALTY = 25

# Keywords that typically appear next to non-PII numbers.
NON_PII_CONTEXT_WORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "version",
    "build",
    "isbn",
    "sku",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        pattern: A Java regex that never matches the empty string.
        clue: A cheaper prefilter regex that must match every text that `pattern` matches. Texts
            that fail it are skipped.
        score: Base confidence of a validated match, from 0 to 100, before context adjustments.
        context: Lowercase keywords that raise the score when found nearby.
    """

    kind: str
    pattern: str
    clue: str
    score: int
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.when(
        F.length(_extract_digits(match)).between(min_digits, max_digits),
        checksums.passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    normalized = F.replace(match, F.lit(" "))
    return F.length(normalized).between(15, 34) & checksums.passes_mod_97(normalized)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows, even on
# a run of a million letters or digits. They do not change what is matched.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:(?<!{_EMAIL_LOCAL_CHARS})|\G){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGIT_RUN_PATTERN = "[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN_PATTERN = r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b"
_SSN_PATTERN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_ROUTING_NUMBER_PATTERN = r"\b[0-9]{9}\b"
_LOCAL_PHONE_PATTERN = (
    r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
)
_SECRET_PATTERN = r"\b(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{24,}+"

_CARD_WORDS = ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta")
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_WORDS = ("iban", "account", "bank", "konto", "compte", "cuenta")
_SECRET_WORDS = ("key", "apikey", "token", "secret", "password", "bearer")

RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL_PATTERN,
        "@",
        90,
        ("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip", _IP_PATTERN, "[0-9]", 75, ("ip", "host", "client", "address"), _is_ip
    ),
    Recognizer(
        "card",
        _DIGIT_RUN_PATTERN,
        "[0-9]",
        80,
        _CARD_WORDS,
        _make_card_validator(16, 19),
    ),
    Recognizer("phone", _PHONE_PATTERN, "[0-9]", 75, _PHONE_WORDS, _is_phone),
    Recognizer("iban", _IBAN_PATTERN, "[0-9]", 80, _BANK_WORDS, _is_iban),
    Recognizer(
        "short_card",
        _DIGIT_RUN_PATTERN,
        "[0-9]",
        30,
        _CARD_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn", _SSN_PATTERN, "[0-9]", 50, ("ssn", "social security"), _is_issuable_ssn
    ),
    Recognizer(
        "routing",
        _ROUTING_NUMBER_PATTERN,
        "[0-9]",
        20,
        ("routing", "aba"),
        checksums.passes_routing_sum,
    ),
    Recognizer("local_phone", _LOCAL_PHONE_PATTERN, "[0-9]", 35, _PHONE_WORDS),
    Recognizer("secret", _SECRET_PATTERN, "[0-9]", 20, _SECRET_WORDS),
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: int>>"


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
    output: str = "spans",
) -> DataFrame:
    """Add a column of the PII spans in `text`, each with `kind`, `start`, `end` and `score`.

    Spans are ordered by recognizer, then by start offset.
    """
    return docs.withColumn(output, _spans(F.col("text"), recognizers, min_score))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `<email>`. Null text stays null.

    Overlapping spans are merged and labelled with the kind of the span that starts first.
    """
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        def build_masked_text(max_ends: Column) -> Column:
            def mask_segment(span: Column, index: Column) -> Column:
                prefix = F.substr(
                    text, max_ends[index] + 1, span["start"] - max_ends[index]
                )
                label = F.format_string("<%s>", span["kind"])
                return F.when(span["start"] >= max_ends[index], F.concat(prefix, label))

            suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
            return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

        return evaluate_once(
            _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest),
            build_masked_text,
        )

    sorted_spans = F.array_sort(
        _spans(text, recognizers, min_score),
        lambda left, right: left["start"] - right["start"],
    )
    return docs.withColumn("text", evaluate_once(sorted_spans, mask_spans))


def _spans(text: Column, recognizers: Sequence[Recognizer], min_score: int) -> Column:
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    empty_spans = F.array().cast(_SPANS_TYPE)

    def apply_recognizers(prefilter_hits: Column) -> Column:
        span_arrays = [
            F.when(
                prefilter_hits[prefilters.index(recognizer.clue)],
                _score_matches(text, recognizer),
            ).otherwise(empty_spans)
            for recognizer in recognizers
        ]
        return F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)

    return evaluate_once(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)), apply_recognizers
    )


def _score_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches as spans, with a null score for those that fail validation.

    Spark returns the matched strings but not their offsets, so offsets are derived from the lengths
    of the matches and the gaps between them. A match's context comes from its two adjacent gaps.
    """

    def build_spans(extracted: Column) -> Column:
        matches = extracted["matches"]
        gaps = extracted["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_chars),
                F.left(gaps[index + 1], context_chars),
            )
            score = (
                recognizer.score
                + CONTEXT_BONUS * _keyword_indicator(context, recognizer.context)
                - CONTEXT_PENALTY * _keyword_indicator(context, NON_PII_CONTEXT_WORDS)
            )
            validated_score = F.when(
                recognizer.confirms(matches[index]), F.least(score, F.lit(100))
            )
            return F.struct(
                F.lit(recognizer.kind),
                end - F.length(matches[index]),
                end,
                validated_score,
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(offset_deltas, lambda left, right: left + right), build_span
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    gaps = F.split(text, recognizer.pattern)
    return evaluate_once(
        F.struct(matches.alias("matches"), gaps.alias("gaps")), build_spans
    ).cast(_SPANS_TYPE)


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any keyword as a whole word, ignoring case, else 0."""
    if not keywords:
        return F.lit(0)
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})").cast(
        "int"
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele scan in O(n log n). `combine` must have identity 0."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, index: combine(
                total, F.coalesce(F.get(totals, index - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return evaluate_once(values, scan)
