"""Tests for secret scanning, with Python's ``re`` as the reference. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from millwright.llm import jobs
from millwright.llm.secrets import (
    LEDGER_TABLE,
    RULES,
    SecretRule,
    redact,
    scan_secrets,
    update_ledger,
)
from millwright.sources.tables import TableFolder
from tests.llm.corpora import edge_case_rows, make_corpus_df
from tests.support import assert_same_rows, rows_by_key, records

SECRET_KEY_PATTERN = "password|passwd|secret|token|api_?key"
GENERIC_RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEY_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2

TEXTS_WITH_SECRETS = [
    f'😀é token = "{HEX}" and {ACCESS}',
    "token=token: abcdefgh, passwd:short; API_KEY' : 'made/up+1=' apikey=123456",
    f"{HEX[:23]} {HEX[:24]}G{HEX} {ACCESS[:19]} AKIA{'1' * 30}",
    "toKen=abcdefgh ſecret=abcdefgh password\t=abcdefgh",
    HEX,
    f"secret=abc secret=abcdef {HEX}\n" * 3000,
]


def reference_secrets_report(doc_id: int | None, text: str | None) -> tuple:
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in matches)
    counts = [sum(rule_index == i for _, rule_index, _, _ in matches) for i in range(3)]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_spans_match_regex_reference(spark, sample_rows, tmp_path):
    rows = [
        *sample_rows,
        *edge_case_rows(),
        *enumerate(TEXTS_WITH_SECRETS),
        *enumerate(TEXTS_WITH_SECRETS),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [reference_secrets_report(*row) for row in rows]
    assert_same_rows(jobs.secret_report(spark, str(tmp_path)), expected)


def test_detects_full_span_of_known_credential_formats(spark):
    credentials = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "github_token": "ghp_" + "MadeUp" * 6,
        "slack_token": "xoxb-made-up-token",
        "web_token": "eyJmadeupxx.eyJmadeupxx.madeupxx",
        "url_password": "://nobody:madeup@",
    }
    rows = records(
        scan_secrets(
            make_corpus_df(spark, ((0, f"é ({s})") for s in credentials.values()))
        )
    )
    detected = {
        s["kind"]: row["text"][s["start"] : s["end"]]
        for row in rows
        for s in row["secrets"]
    }
    assert detected == credentials


def test_scans_only_new_blob_rule_pairs(spark, target: TableFolder):
    def run_scan(rows: list, rules=RULES) -> tuple[dict, int]:
        scanned_by_id = rows_by_key(
            scan_secrets(make_corpus_df(spark, rows), target.folder, rules), "doc_id"
        )
        kinds_by_id = {
            doc_id: [secret["kind"] for secret in row["secrets"]]
            for doc_id, row in scanned_by_id.items()
        }
        return kinds_by_id, target.read(LEDGER_TABLE).count()

    initial_rows = [(1, HEX), (2, "pin 1234"), (3, HEX)]
    assert run_scan(initial_rows) == ({1: ["hex"], 2: [], 3: ["hex"]}, 2 * len(RULES))
    assert run_scan([(9, HEX)]) == ({9: ["hex"]}, 2 * len(RULES))
    assert run_scan([(9, HEX), (10, ACCESS)]) == (
        {9: ["hex"], 10: ["access"]},
        3 * len(RULES),
    )

    new_rule = SecretRule("pin", r"pin \d{4}")
    modified_rule = SecretRule("pin", r"pin \d{5}")
    expected = {1: ["hex"], 2: ["pin"], 3: ["hex"]}
    assert run_scan(initial_rows, [*RULES, new_rule]) == (expected, 3 * len(RULES) + 2)
    assert run_scan(initial_rows, [modified_rule]) == (
        {1: [], 2: [], 3: []},
        3 * len(RULES) + 4,
    )


def test_incremental_update_returns_only_matching_ledger_entries(
    spark, target: TableFolder
):
    update_ledger(
        make_corpus_df(spark, ((n, f"{n} {HEX}") for n in range(500))), target
    )
    files_before = target.files.names_in(target.path(LEDGER_TABLE))
    assert update_ledger(
        make_corpus_df(spark, [(0, f"7 {HEX}")]), target
    ).count() == len(RULES)
    assert target.files.names_in(target.path(LEDGER_TABLE)) == files_before


def test_redacts_large_text_with_many_secrets(spark):
    clean_segments = [
        f"\n😀{'é' * (700 if n % 999 == 0 else n % 7)} " for n in range(100_000)
    ]
    scanned_df = scan_secrets(make_corpus_df(spark, [(1, HEX.join(clean_segments))]))
    [(redacted_text,)] = scanned_df.select(
        redact(F.col("text"), F.col("secrets"))
    ).collect()
    assert redacted_text.split("[REDACTED]") == clean_segments


def test_redaction_merges_overlapping_and_adjacent_secrets(spark):
    texts = {
        1: f'é token = "{HEX}" mid {ACCESS}{"f" * 24} end',
        2: HEX,
        3: "clean",
        4: None,
    }
    docs_df = make_corpus_df(spark, texts.items()).withColumns(
        {"blob": F.lit(1), "secrets": F.lit(2)}
    )
    redacted_df = scan_secrets(docs_df).withColumn(
        "text", redact(F.col("text"), F.col("secrets"))
    )
    assert {
        doc_id: (row["text"], row["blob"])
        for doc_id, row in rows_by_key(redacted_df, "doc_id").items()
    } == {
        1: ('é [REDACTED]" mid [REDACTED] end', 1),
        2: ("[REDACTED]", 1),
        3: ("clean", 1),
        4: (None, 1),
    }
    assert records(scan_secrets(make_corpus_df(spark, []))) == []
