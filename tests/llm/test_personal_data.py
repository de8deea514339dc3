"""Test seed detection against reference regexes, and bootstrapping on injected cases. All personal data is synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_document_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm.personal_data import (
    KINDS,
    SEED_KINDS,
    BootstrapConfig,
    find_personal_data,
)
from thawline.llm.queries import personal_data_report, _read_documents
from thawline.llm.spans import redact


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(REFERENCE_FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_FORMATS)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_seed_spans_equal_leftmost_regex_matches(table):
    rng = random.Random(0)
    parts = [
        "a@b.co",
        "@",
        ".",
        "_",
        "x",
        "é",
        "😀",
        " ",
        "\n",
        "-",
        "+",
        "1",
        "256",
        "10.0.0.1",
        "0000000000007.1.1.1",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-2233",
        "+378282246310005",
        "99999999999.1.1.1",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1_500)]
    texts += [
        None,
        "",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        f"{generate_text(0, 100_000)} a@b.co",
        "10.0.0.1, " * 5_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a@b.co"), (None, " 1.2.3.4")]
    result_df = find_personal_data(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)), BootstrapConfig(rounds=0)
    )
    assert_rows_equal(
        _read_documents(result_df, SEED_KINDS, KINDS),
        [reference_report(*row) for row in rows],
    )


def test_bootstrap_propagates_confidence_between_patterns_and_identifiers(table):
    texts = [
        f"{generate_text(n, 5)}. Call me on +1 555 010 {n:04d}, {generate_text(-n, 5)}"
        for n in range(80)
    ]
    texts += [f"Call me on 555 020 {n:04d}. Fax 555 020 {n:04d}." for n in range(20)]
    texts += [f"Write to user{n}@example.org!" for n in range(15)]
    # "Order" mostly precedes non-phone numbers, and duplicates of a seed count only once toward a pattern's support.
    texts += [
        f"Order {prefix}{n:04d}"
        for n in range(12)
        for prefix in ("+1 555 030 ", "7000", "8000")
    ]
    texts += ["Ping +1 555 040 0000"] * 50
    cases = {
        "😀 call me on (555) 010-9999 today": [("phone_like", "(555) 010-9999")],
        "Fax 555.777.1234": [("phone_like", "555.777.1234")],
        "It was 555.777.1234 again": [("phone_like", "555.777.1234")],
        "write to jane[at]example[dot]org.": [
            ("email_like", "jane[at]example[dot]org")
        ],
        "Write to user1@example.org": [("email", "user1@example.org")],
        "Call me on Tuesday, or call me on 12 May": [],
        "Order 90000001": [],
        "Ping 555 040 1111": [],
        "a" * 300_000 + " 1": [],
        "1 " * 300_000 + "1x": [],
    }
    docs = table(DOCS_SCHEMA, enumerate([*cases, *texts]))
    actual = collect_sorted_rows(
        find_personal_data(docs).filter(col("doc_id") < len(cases))
    )
    for (_, spans), (text, expected) in zip(actual, cases.items(), strict=True):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected
    assert 0.8 <= actual[1][1][0]["confidence"] < actual[0][1][0]["confidence"] < 1


def reference_bootstrap(mentions, labels):
    """Propagate seed (confidence, kind) labels through (pattern, value) mentions and return all labels and the round count."""
    values_by_pattern, rounds = defaultdict(set), 0
    for pattern, value in mentions:
        values_by_pattern[pattern].add(value)
    while True:
        new_labels = {}
        for values in values_by_pattern.values():
            support_by_kind, unlabelled = Counter(), values - labels.keys()
            for confidence, kind in map(labels.get, values - unlabelled):
                support_by_kind[kind] += confidence
            for kind, support in support_by_kind.most_common(1):
                conflicts = sum(
                    labels[value][1] != kind for value in values - unlabelled
                )
                if (
                    pattern_confidence := support
                    / (support + 2 * conflicts + 0.25 * len(unlabelled) + 2)
                ) >= 0.8:
                    new_labels |= {
                        value: max(
                            new_labels.get(value, ()), (pattern_confidence, kind)
                        )
                        for value in unlabelled
                    }
        if not new_labels:
            return labels, rounds
        labels, rounds = labels | new_labels, rounds + 1


def test_query_matches_reference_bootstrap_on_long_pattern_chain(spark, tmp_path):
    phones = [f"+1 555 010 {n:04d}" for n in range(200)]
    emails = [f"user{n}@example.org" for n in range(30)]
    tiers = [
        phones,
        *(
            [f"555 {size:03d} {n:04d}" for n in range(size)]
            for size in (120, 70, 40, 20, 8)
        ),
    ]
    patterns = "call dial ring fax text".split()
    mentions = [
        (pattern, value)
        for pattern, *tier_pair in zip(patterns, tiers, tiers[1:])
        for tier in tier_pair
        for value in tier
    ]
    mentions += [("mail", value) for value in [*emails, "jo[at]example"]]
    mentions += [
        ("contact", value) for value in [*emails, *phones[:30], "555 999 0000"]
    ]
    mentions += [("beep", value) for value in [*tiers[-1], "555 999 0001"]]
    seeds = dict.fromkeys(phones, (1.0, "phone")) | dict.fromkeys(
        emails, (1.0, "email")
    )
    labels, rounds = reference_bootstrap(mentions, seeds)
    assert rounds > 4 and not labels.keys() & {"555 999 0000", "555 999 0001"}

    def format_span(pattern, value):
        return f"{labels[value][1]}{'' if value in seeds else '_like'}:{len(pattern) + 1}:{len(pattern) + 1 + len(value)}"

    result_df = personal_data_report(
        spark, write_document_rows(tmp_path, list(enumerate(map(" ".join, mentions))))
    )
    expected = [
        format_span(pattern, value) if value in labels else ""
        for pattern, value in mentions
    ]
    assert collect_sorted_rows(result_df, "doc_id", "spans") == list(
        enumerate(expected)
    )


def test_redaction_merges_overlapping_spans(table):
    schema = "text string, spans array<struct<start int, end int, kind string>>"
    rows = [
        ("😀 0123456789 z", [(2, 6, "card"), (4, 8, "phone"), (10, 12, "ip")]),
        ("clean", []),
        (None, []),
    ]
    redacted_df = table(schema, rows).select(redact(col("text"), col("spans")))
    assert collect_sorted_rows(redacted_df) == [
        (None,),
        ("clean",),
        ("😀 [card]67[ip] z",),
    ]


def reference_redaction(text, spans):
    parts, cursor = [], 0
    for start, end, kind in spans:
        parts += [text[cursor:start], f"[{kind}]"] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_redaction_matches_reference_including_long_text_with_many_spans(table):
    rng = random.Random(0)
    rows = [
        (
            "é 10.0.0.1," * 200_000,
            [(11 * n + 2, 11 * n + 10, "ip") for n in range(200_000)],
        )
    ]
    for _ in range(300):
        starts = sorted(rng.choices(range(24), k=rng.randint(0, 6)))
        spans = [
            (start, start + rng.randint(1, 7), rng.choice(KINDS)) for start in starts
        ]
        rows.append(("".join(rng.choices("a é😀\ufeff\n", k=30)), spans))
    input_df = table(
        "text string, spans array<struct<start int, end int, kind string>>", rows
    )
    assert_rows_equal(
        input_df.select(redact(col("text"), col("spans"))),
        [(reference_redaction(*row),) for row in rows],
    )


def test_handles_empty_input_and_rejects_invalid_settings(table):
    assert collect_sorted_rows(find_personal_data(table(DOCS_SCHEMA, []))) == []
    with pytest.raises(ValueError):
        BootstrapConfig(min_confidence=0.4)
