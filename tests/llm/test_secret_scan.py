"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from feedsieve.llm import jobs
from feedsieve.llm.secret_scan import redact, scan_secrets, iter_window_entropies
from tests.llm.corpora import (
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import to_multiset

RANDOM_TOKEN = "q7Zp2LxV9mKd4RtB8wYc1HsN6fJg3UaE"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def get_detected_secrets(spark, texts, **options):
    rows = scan_secrets(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def summarize_pattern_matches(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_incremental_entropies_match_full_recomputation():
    token = bytes(random.Random(0).choices(b"aaaabbcdefgh", k=300))
    windows = (Counter(token[start : start + 20]) for start in range(281))
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts.values()) for counts in windows
    ]
    assert list(iter_window_entropies(token, 20)) == pytest.approx(expected)


def test_job_reports_all_known_secret_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        "AKIA",
        "0a1b2c3d4e5f",
        "Q9Z8Y7X6",
        *"=: \"'é🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter(
        (doc_id, *summarize_pattern_matches(text)) for doc_id, text in enumerate(texts)
    )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert (
        to_multiset(jobs.secret_findings(spark, str(tmp_path)).drop("spans"))
        == expected
    )


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", string.ascii_lowercase + string.digits, string.ascii_letters],
)
def test_detects_high_entropy_strings_without_keyword(spark, alphabet):
    rng = random.Random(1)
    tokens = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    detected = get_detected_secrets(
        spark, [f"größe 🙂 {token}, and so on" for token in tokens]
    )
    assert (
        sum(
            [text for _, text in secrets] == [token]
            for secrets, token in zip(detected, tokens)
        )
        >= 192
    )


def test_sliding_window_detects_secret_in_low_entropy_padding(spark):
    padded = "A" * 300 + RANDOM_TOKEN + "A" * 300
    assert get_detected_secrets(spark, [padded]) == [[("entropy_base64", padded)]]


def test_benign_long_strings_are_not_flagged(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractQuickJumpingWizardFactoryBuilder",
        "org/docs/v2/quick-start/building_jumbo_widgets",
        "9b2f6c1e-84d7-4a35-b0c9-71e5d3a8f426",
        "sha512-" + RANDOM_TOKEN,
        string.ascii_letters + string.digits,
        "31415926535897932384",
        prose(random.Random(0), 2000),
    ]
    assert get_detected_secrets(spark, benign_texts) == [[]] * len(benign_texts)


def test_allow_list_suppresses_only_entropy_findings(spark):
    texts = [RANDOM_TOKEN, f"token={RANDOM_TOKEN}"]
    assert get_detected_secrets(spark, texts, allow_list=["q7Zp"]) == [
        [],
        [("assign", texts[1])],
    ]


def test_redacts_overlapping_findings_at_end_of_long_text(spark):
    text = "é " * 300_000 + f"secret: {'0a1b2c' * 5} or {RANDOM_TOKEN}!"
    scanned_df = scan_secrets(documents(spark, [text]))
    (redacted,) = scanned_df.select(redact(col("text"), col("secrets"))).first()
    assert redacted == "é " * 300_000 + "[SECRET] or [SECRET]!"


def test_handles_edge_case_rows_and_empty_corpus(spark):
    scanned_df = scan_secrets(make_edge_case_documents(spark)).select(
        "doc_id", "secrets", "spans"
    )
    assert to_multiset(scanned_df) == Counter(
        (row[0], (), "mine") for row in make_edge_case_rows()
    )
    assert scan_secrets(make_empty_corpus(spark)).collect() == []
