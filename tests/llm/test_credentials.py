"""Tests for credential scanning against Python regexes. All credentials here are fake."""

import hashlib
import re

from playfactor.llm import queries
from playfactor.llm.credentials import find_credentials, redact_credentials
from tests.helpers import assert_same_rows
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

# Fake credentials for testing; none of them grants access to anything.
ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp0Key" * 4
HEX = "0123456789abcdef"

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def strong_findings(text, group=2):
    text = text or ""
    findings = [
        ("assign", *m.span(group))
        for m in re.finditer(_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_sample_report_matches_reference(spark, sample, sample_rows):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        findings = strong_findings(text, group=0)
        counts = (
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        )
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(
        queries.credential_findings(spark, sample.path).drop("spans"), expected
    )


def test_reported_assignment_span_starts_at_keyword(spark, documents, tmp_path):
    texts = [
        f'😀 Token = "{HEX}"',
        f"{HEX}api_key:{ACCESS}",
        "user=ann passwd=hunter2",
        None,
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    first_spans = "assign:2:27,hex:11:27"
    second_spans = "hex:0:17,assign:16:44,access:24:44"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest()
        for spans in (first_spans, second_spans, "")
    ]
    expected = [
        (0, 1, 0, 1, digests[0], first_spans),
        (1, 1, 1, 1, digests[1], second_spans),
        (2, 0, 0, 0, digests[2], "account:5:8,short_secret:16:23"),
        (3, 0, 0, 0, digests[2], ""),
    ]
    assert_same_rows(queries.credential_findings(spark, str(tmp_path)), expected)


def test_strong_findings_in_edge_case_and_long_texts(documents, tight_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀é API_KEY" : "{HEX}" 😀 {ACCESS}{ACCESS} {ACCESS[:17]} {HEX[1:]}',
        f"token=secret = {KEY} ſecret={KEY} toKen={KEY} passwd:elevenchars\n",
        f"{HEX}\n\n{HEX} secret={ACCESS}",
        f"{generate_text(0, 50_000)} " + f"é user=ann token={HEX} " * 5000,
    ]
    for row in find_credentials(documents(texts)).collect():
        actual = [
            finding[:3]
            for finding in row.findings
            if finding.kind in ("assign", "access", "hex")
        ]
        assert actual == strong_findings(texts[row.doc_id])


def test_weak_findings_require_nearby_partner_in_same_scope(documents):
    cases = {
        f"password=hunter2 {KEY}": [],
        f"user=ann https://db.example.com {KEY[:31]}": [],
        "user=ann\npassword=hunter2": [("account", 18), ("short_secret", 5)],
        "user=ann\n \npassword=hunter2": [],
        "user=ann\n[other]\npassword=hunter2": [],
        "user=ann password=abc": [],
        f"{ACCESS}{' ' * 200}{KEY}": [("access", 220), ("bare_key", 0)],
        f"{ACCESS}{' ' * 201}{KEY}": [("access", None)],
        "mysql://ann:pw@db.example.com": [("endpoint", 12), ("url_password", 8)],
        "host=a.b password=hunter2     host=c.d": [
            ("endpoint", 18),
            ("short_secret", 5),
            ("endpoint", 18),
        ],
    }
    rows = find_credentials(documents(list(cases))).orderBy("doc_id").collect()
    assert [
        [(finding.kind, finding.partner) for finding in row.findings] for row in rows
    ] == [*cases.values()]


def test_redaction_masks_values_and_keeps_all_rows_and_columns(documents, with_clashes):
    cases = {
        f'😀 token = "{HEX}xy" é': '😀 token = "[REDACTED]" é',
        f"{ACCESS} {KEY}": "[REDACTED] [REDACTED]",
        "user=ann mysql://ann:pw@db": "user=ann mysql://ann:[REDACTED]@db",
        **{text: text for text in ("password=hunter2", *EDGE_CASE_TEXTS)},
    }
    docs = with_clashes(
        documents([(doc_id, text) for doc_id in (1, 1, None) for text in cases])
    )
    redacted = redact_credentials(docs)
    assert redacted.columns == docs.columns
    expected = [
        (doc_id, text, "mine") for doc_id in (1, 1, None) for text in cases.values()
    ]
    assert_same_rows(redacted.select("doc_id", "text", "spans"), expected)


def test_empty_table(documents):
    assert redact_credentials(documents([])).collect() == []
