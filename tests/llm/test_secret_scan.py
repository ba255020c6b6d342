"""Tests that secret detection matches a full-text regex scan. All secrets here are fake."""

import hashlib
import re
import zlib
from random import Random

from lakegauge.llm import queries
from lakegauge.llm.secret_scan import (
    BASE62,
    BASE_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.by_hand import read_rows
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import create_df

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


def reference_spans(text):
    spans = [
        (kind, *match.span(), match.start(1))
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def checked_token(prefix, body):
    checksum = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(BASE62[checksum // 62**power % 62] for power in range(5, -1, -1))
    )


def test_prefilter_has_no_false_negatives(spark):
    fragments = "token ToKeN secreT api_key apikey passwd ſecret = : ' \" AKIA akia Z9Z9Z9 😀 İ".split()
    fragments += [" ", " ", "=", "0123456789abcdef", "abcdef", "\n"]
    texts = ["".join(Random(seed).choices(fragments, k=60)) for seed in range(1500)]
    texts.append("0f" * 100_000)
    expected = [(n, reference_spans(text)) for n, text in enumerate(texts)]
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    findings = find_secrets(documents(spark, texts), BASE_RULES)
    assert_same_rows(findings.select("doc_id", "secrets"), expected)


def test_matches_require_valid_checksum(spark):
    token = checked_token("ghp_", "MadeUp" * 5)
    valid = {
        token: "checked_token",
        "4111 1111 1111 1111": "card",
        "5555555555554444": "card",
        "GB82 WEST 1234 5698 7654 32": "iban",
    }
    invalid = [secret[:-1] + ("7" if secret[-1] != "7" else "8") for secret in valid]
    findings = find_secrets(
        documents(spark, [f"é IBAN {secret} etc" for secret in [*valid, *invalid]])
    )
    expected = [([kind], [7], [7 + len(secret)]) for secret, kind in valid.items()]
    actual = findings.select("secrets.kind", "secrets.value_start", "secrets.end")
    assert_same_rows(actual, expected + [([], [], [])] * len(invalid))


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    texts = [f'😀 token = "{"ab" * 20}" end', f"{key}!", "token = short", None, ""]
    redacted = redact_secrets(documents(spark, texts))
    expected = ['😀 token = "[SECRET]" end', "[SECRET]!", *texts[2:]]
    assert_same_rows(redacted.select("doc_id", "text"), enumerate(expected))
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()


def test_supports_custom_rules(spark):
    findings = find_secrets(
        documents(spark, ["a PIN42"]),
        [SecretRule("pin", r"PIN(\d+)", ("pin",), group=1)],
    )
    assert_same_rows(findings.select("secrets"), [([("pin", 2, 7, 5)],)])


def test_preserves_edge_case_rows_and_scans_once_without_shuffle(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()), "SECRETS kind"
    )
    findings = find_secrets(docs)
    assert_same_rows(findings.drop("secrets"), docs.drop("SECRETS"))
    assert_same_rows(redact_secrets(docs), docs)
    plan = get_query_plan(findings.filter("size(secrets) > 0"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_sample_findings_match_reference_scan(spark, sample_dir):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        spans = reference_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(queries.secret_findings(spark, sample_dir).drop("spans"), expected)
