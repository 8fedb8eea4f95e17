"""All addresses and numbers in these tests are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallycast.llm import queries
from tallycast.llm.pii import candidates, detection
from tallycast.llm.pii.examples import generate_annotated_examples
from tallycast.llm.pii.model import Detector, fit_detector
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    sha256,
    read_document_texts,
)
from tests.support import get_executed_plan


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark) -> Detector:
    return Detector.from_json(detection.fit_default_detector(spark).to_json())


def test_base_spans_match_reference_rules(spark, detector):
    fragments = (
        "a@b.c",
        "x.y+z@mail-1.example.org",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "_",
        "1",
        "0",
        "255",
        "256",
        "10.0.0.1",
        "0001.02.3.4",
        "4111 1111 1111 1111",
        "000000000000",
        "+1 (555) 010-9999",
        "(",
        "😀",
        "é",
        "\n",
        "word",
    )
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(1_500)
    ] + make_edge_case_rows()
    results = (
        detection.with_pii_spans(documents(spark, rows), detector)
        .select("text", "spans")
        .collect()
    )
    assert len(results) == len(rows)
    for text, spans in results:
        assert [span[:3] for span in spans if span.is_base] == find_reference_spans(
            text or ""
        )
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_generates_candidates_for_all_mailbox_variants(spark):
    at_variants = " at ", " AT ", " @ ", "(at)", " [At] ", "[at)"
    addresses = [
        f"jane{at}example{dot}com"
        for at in at_variants
        for dot in (".", " dot ", "(dot)")
    ]
    generator_index = [generator.kind for generator in candidates.GENERATORS].index(
        "mailbox"
    )
    docs = documents(spark, enumerate(f"ask {address} today" for address in addresses))
    for doc_id, candidate_spans in docs.select(
        "doc_id", candidates.generate_candidates(F.col("text"))
    ).collect():
        spans = [
            (span.start, span.end)
            for span in candidate_spans
            if span.generator == generator_index
        ]
        assert spans == [(4, 4 + len(addresses[doc_id]))], addresses[doc_id]


def test_redaction_uses_format_and_context(spark, detector):
    cases = {
        "😀 Write to a.b@example.com,﻿ or 10.1.2.3﻿.": "😀 Write to <EMAIL>,﻿ or <IP>﻿.",
        "He gave (212) 555-0147 to us": "He gave <TELEPHONE> to us",
        "x +1 (269) 555-0196 4111111111111111 y": "x <TELEPHONE> <NUMBER> y",
        "ask jane [at] example [dot] org today": "ask <MAILBOX> today",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay <ACCOUNT> soon",
        "from 2001:db8:85a3::8a2e:370 came": "from <HOST> came",
        "My phone: 2125550147.": "My phone: <NUMBER>.",
        "user@10.0.0.1 wrote": "<EMAIL> wrote",
    }
    non_pii_texts = (
        "Your order: 2125550147.",
        "On 2021-03-14 at 12:30:45 we met at noon.",
        "Version 10.2.19041, ISBN 978-3-161-48410-0, pi is 3.141592653.",
        "Licensed under the Apache License, Version 2.0.",
    )
    cases |= {text: text for text in non_pii_texts}
    redacted = (
        detection.redact(documents(spark, enumerate(cases)), detector)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_chars) for row in redacted] == [
        (text, len(text)) for text in cases.values()
    ]


def test_recall_precision_and_calibration_on_held_out_examples(spark, detector):
    examples = detection.with_pii_spans(
        generate_annotated_examples(spark, 2_000, seed=1), detector, "found"
    ).collect()
    covered = [
        any(span.start <= gold.start and span.end >= gold.end for span in row.found)
        for row in examples
        for gold in row.spans
    ]
    predictions = [
        (span.probability, bool(row.spans))
        for row in examples
        for span in row.found
        if not span.is_base
    ]
    mean_probability, precision = (
        sum(values) / len(predictions) for values in zip(*predictions, strict=True)
    )
    assert sum(covered) / len(covered) > 0.95 and precision > 0.95
    assert mean_probability == pytest.approx(precision, abs=0.05)


def test_redaction_handles_long_runs_and_many_spans(spark, detector):
    texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "é 1.2.3.4; " * 20_000,
    ]
    redacted = detection.redact(documents(spark, enumerate(texts)), detector)
    expected = [*texts[:3], "<EMAIL>", "é <IP>; " * 20_000]
    assert collect_row_counts(
        redacted.select("doc_id", F.sha2("text", 256))
    ) == Counter(enumerate(map(sha256, expected)))


def test_redaction_preserves_non_pii_rows_and_fit_rejects_empty_input(spark, detector):
    for rows in (make_edge_case_rows(), []):
        assert collect_row_counts(
            detection.redact(documents(spark, rows), detector)
        ) == collect_row_counts(documents(spark, rows))
    with pytest.raises(ValueError, match="more texts"):
        fit_detector(generate_annotated_examples(spark, 0))


def test_pii_spans_query_matches_reference_without_udfs_or_shuffles(spark, data_dir):
    result = queries.pii_spans(spark, data_dir)
    texts = read_document_texts(data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = find_reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(spans.split(","))
