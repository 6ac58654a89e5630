"""Tests for PII handling. All addresses, numbers and keys are synthetic or published examples."""

import hashlib
import random
import re

from tallyspark.llm import queries
from tallyspark.llm.pii import detect_pii, mask_pii
from tests.compare import collect_rows
from tests.llm.made_up import documents

CARD = "4111 1111 1111 1111"


def passes_luhn(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        *" \n.-_@+1é😀",
        "a@b.c",
        "10.0.0.1",
        "256",
        "000000000007",
        "+1 (555) 010-9999",
        CARD,
    ]
    fragments += ["order ", " call "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "x@y.z 1.1.1.1 " * 3000,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = collect_rows(queries.personal_data_spans(spark, str(tmp_path)))
    for (_, *counts, digest, spans), text in zip(actual, texts, strict=True):
        expected = ",".join(find_reference_spans(text))
        assert spans.startswith(expected), text
        assert digest == hashlib.sha256(expected.encode()).hexdigest()
        assert counts == [expected.count(kind) for kind in REFERENCE_RULES]


def test_masking_uses_checksums_and_context_keywords(spark):
    expected_by_text = {
        f"é😀 {CARD}, not 4111 1111 1111 1112": "é😀 <card>, not 4111 1111 1111 1112",
        "GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "<iban> or <iban>",
        "DE88370400440532013000": "DE88370400440532013000",
        "Amex: 378282246310005": "Amex: <short_card>",
        "about 378282246310005 stars": "about 378282246310005 stars",
        "routing 011000015, routing 011000016": "routing <routing>, routing 011000016",
        "123-45-6789 but 000-45-6789": "<ssn> but 000-45-6789",
        "invoice 123-45-6789": "invoice 123-45-6789",
        "Call (555) 010-9999": "Call <local_phone>",
        "hotel 555-010-9999": "hotel 555-010-9999",
        'api_key = "0123456789abcdef0123456789abcdef"': 'api_key = "<secret>"',
        "me@10.0.0.1.example.org and 10.0.0.2": "<email> and <ip>",
        "x" * 500_000 + "@ 1": "x" * 500_000 + "@ 1",
        "": "",
        None: None,
    }
    docs = documents(spark, list(enumerate(expected_by_text)))
    masked_docs = mask_pii(docs)
    assert masked_docs.columns == docs.columns
    assert collect_rows(masked_docs, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )


def test_context_adjusts_score_independently_per_row(spark, capsys):
    texts = [CARD, CARD, f"card {CARD}", f"{CARD} order", f"card{' x' * 30} {CARD}"]
    detections = detect_pii(documents(spark, [(None, text) for text in texts]))
    assert [row.spans[0].score for row in detections.collect()] == [80, 80, 100, 55, 80]
    detections.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert detect_pii(documents(spark, [])).isEmpty()
