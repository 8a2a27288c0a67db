"""Tests for secret detection and masking. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string
import uuid
from importlib import import_module

import numpy as np
import pytest

from ridetally.llm.markov import RandomnessModel
from ridetally.llm.queries import fit_secret_scanner, secret_spans
from ridetally.llm.secret_scan import SecretScanner
from ridetally.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

SAMPLE_SCHEMA = "token string, is_random boolean"
HEX = "0123456789abcdef" * 2
KEY = "q7ZxK2pW9vLm4RtY8sBn3Hd6"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def scanner():
    return fit_secret_scanner(documents(prose(n, 50) for n in range(100)))


def scan_spans(scanner, texts):
    return [
        list(map(tuple, row[0]))
        for row in documents(texts).select(scanner.spans()).collect()
    ]


def find_expected_spans(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_on_boundary_cases(scanner):
    cases = {
        "😀é PassWord : '12345678'": [("assign", 3, 23)],
        "password=1234567 token:\t12345678": [],
        "token=secret:12345678": [],
        "ſecret=12345678": [],
        "AKIA0123456789AB AKIA0123456789A": [("access", 0, 16)],
        f'"apikey": "{HEX}"': [("assign", 1, 43), ("hex", 11, 43)],
    }
    assert dict(zip(cases, scan_spans(scanner, cases))) == cases
    assert {text: find_expected_spans(text) for text in cases} == cases


def test_model_distinguishes_unseen_keys_from_identifiers(scanner):
    rng = random.Random(5)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(n)).decode() for encode in encoders for n in range(15, 60)
    ]
    keys += [str(uuid.UUID(bytes=rng.randbytes(16))) for _ in range(40)]
    module_names = (
        "asyncio builtins inspect pyspark.errors pyspark.ml.feature ssl sys".split()
    )
    modules = map(import_module, module_names)
    identifiers = sorted(
        {name for module in modules for name in dir(module) if len(name) >= 20}
    )
    assert len(identifiers) > 100
    assert np.mean([bool(spans) for spans in scan_spans(scanner, keys)]) >= 0.97
    assert np.mean([bool(spans) for spans in scan_spans(scanner, identifiers)]) <= 0.01


def test_short_keys_are_detected_and_masked(scanner):
    rng = random.Random(7)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=k)) for k in range(16, 20) for _ in range(100)
    ]
    module_names = (
        "asyncio builtins inspect pyspark.errors pyspark.ml.feature ssl sys".split()
    )
    modules = map(import_module, module_names)
    identifiers = sorted(
        {name for module in modules for name in dir(module) if 16 <= len(name) < 20}
    )
    assert len(identifiers) > 100
    assert np.mean([bool(spans) for spans in scan_spans(scanner, keys)]) >= 0.97
    assert np.mean([bool(spans) for spans in scan_spans(scanner, identifiers)]) <= 0.01
    header_df = documents([f"Bearer {KEY[:16]}"])
    assert header_df.select(scanner.masked(mask="#")).first()[0] == "Bearer #"


def test_model_learns_from_training_labels():
    invalid_rows = [(None, True), ("é", None), ("", True)]
    rows = [(string.ascii_lowercase, True), ("zzzz" * 6, False), *invalid_rows]
    model = RandomnessModel.fit(frame(SAMPLE_SCHEMA, rows * 50))
    sequential_score, repeated_score, empty_score = model.log_likelihood_ratios(
        ["cdefghij", "zzzzzzzz", ""]
    )
    assert repeated_score < empty_score == 0 < sequential_score
    untrained_scanner = SecretScanner(RandomnessModel.fit(frame(SAMPLE_SCHEMA, [])))
    assert scan_spans(untrained_scanner, [KEY, HEX]) == [[], [("hex", 0, 32)]]


def test_masking_merges_overlapping_spans_at_end_of_long_text(scanner):
    prefix = prose(1, 30_000)
    docs_df = documents(
        [f"{prefix} {KEY}== and token={HEX}!", "1234567890" * 3 + " " + "-" * 40]
    )
    masked, clean = (
        row[0] for row in docs_df.select(scanner.masked(mask="#")).collect()
    )
    assert masked == f"{prefix} # and #!" and "#" not in clean


def test_finds_no_secrets_in_edge_case_rows_or_empty_input():
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, make_edge_case_rows()))
    scanner = fit_secret_scanner(docs_df)
    actual = docs_df.select(scanner.spans(), scanner.masked()).collect()
    assert list(map(tuple, actual)) == [
        ([], row[1] or "") for row in make_edge_case_rows()
    ]
    assert scan_spans(fit_secret_scanner(documents([])), []) == []


def test_query_finds_all_known_spans_without_false_positives(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in find_expected_spans(text)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(secret_spans(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)
