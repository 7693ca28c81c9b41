"""Incremental secret scanning across all document versions, in pure Spark SQL.

Each text is a content-addressed blob keyed by its SHA-256, and each rule is keyed by a hash of its
definition. A ledger table records the result for every (blob, rule) pair, even with no findings. A
scan processes only the pairs missing from the ledger, then joins the findings back to every row
with that blob. Unchanged texts are never rescanned, and adding or editing a rule triggers a scan
with that rule only. The ledger stores hashes and offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.columns import bind_once, unique_column_name, text_or_empty
from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize
from millwright.sources.tables import TableFolder

LEDGER_TABLE = "secret_ledger"
# A (blob, rule) pair with no findings is stored as one row with null offsets.
_LEDGER_SCHEMA = "blob BINARY, rule_version STRING, start BIGINT, end BIGINT"
# Block size, in characters, for substring lookups during redaction.
_BLOCK_CHARS = 256


class SecretRule(NamedTuple):
    """A detection rule based on a Java regular expression, which must not match the empty string.

    Matches are leftmost and non-overlapping. A match whose capture ``group`` is shorter than
    ``min_length`` is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the findings could change."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)


def scan_secrets(
    versions: DataFrame,
    ledger_folder: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based code point positions, with ``end`` exclusive. Findings are sorted by
    start, then by rule order. Only ``text`` is read, so other columns (such as a path or revision)
    may contain nulls or duplicates. Null and empty texts have no findings, and an empty input
    returns no rows. The ledger is updated eagerly; without ``ledger_folder``, a new one is created.
    """
    rules = list(dict.fromkeys(rules))
    tables = TableFolder(versions.sparkSession, ledger_folder)
    entries = update_ledger(versions, tables, rules)

    join_key = unique_column_name(versions, "blob")
    findings_col = unique_column_name(versions, "found")
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    findings = materialize(
        entries.withColumn("rule", rule_position.cast("int"))
        .where("start IS NOT NULL AND rule > 0")
        .groupBy(F.col("blob").alias(join_key))
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))).alias(
                findings_col
            )
        )
    )
    finding_count = findings.agg(F.sum(F.size(findings_col))).first()[0] or 0

    def label_finding(finding: Column) -> Column:
        kind = F.element_at(F.lit([rule.kind for rule in rules]), finding["rule"])
        return F.struct(
            kind.alias("kind"),
            *(finding[field].alias(field) for field in ("start", "end")),
        )

    joined = versions.withColumn(join_key, _content_hash()).join(
        broadcast_if_small(findings, finding_count), join_key, "left"
    )
    secrets = F.transform(F.coalesce(F.col(findings_col), F.array()), label_finding)
    return joined.withColumn("secrets", secrets).drop(join_key, findings_col)


def update_ledger(
    versions: DataFrame, tables: TableFolder, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan the (blob, rule) pairs missing from the ledger, and return the input blobs' entries.

    Only hashes are joined against the ledger, so a small increment shuffles just its own texts and
    entries, regardless of ledger size. All rows for a pair are written to one file, so an
    interrupted run leaves each pair either fully recorded or absent.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    blobs = versions.select(
        _content_hash().alias("blob"), text_or_empty().alias("text")
    )
    rule_versions = F.lit([rule.version for rule in rules])
    if not tables.exists(LEDGER_TABLE):
        unscanned = blobs.dropDuplicates(["blob"]).withColumn("wanted", rule_versions)
        tables.append(LEDGER_TABLE, _build_ledger_entries(unscanned, rules))
        return tables.read(LEDGER_TABLE, _LEDGER_SCHEMA)

    input_hashes = materialize(blobs.select("blob").distinct())
    lookup = broadcast_if_small(input_hashes)

    def read_entries() -> DataFrame:
        return tables.read(LEDGER_TABLE, _LEDGER_SCHEMA).join(lookup, "blob", "semi")

    scanned = (
        read_entries().groupBy("blob").agg(F.collect_set("rule_version").alias("seen"))
    )
    pending = materialize(
        input_hashes.join(scanned, "blob", "left")
        .select(
            "blob",
            F.array_except(rule_versions, F.coalesce("seen", F.array())).alias(
                "wanted"
            ),
        )
        .where("size(wanted) > 0")
    )
    if pending_count := pending.count():
        unscanned = blobs.join(
            broadcast_if_small(pending, pending_count * len(rules)), "blob"
        )
        tables.append(
            LEDGER_TABLE,
            _build_ledger_entries(unscanned.dropDuplicates(["blob"]), rules),
        )
    return read_entries()


def _build_ledger_entries(
    unscanned: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Build ledger rows by scanning each ``blob``'s ``text`` with the rules in ``wanted``."""
    match_exprs = [
        F.when(F.array_contains("wanted", rule.version), _find_rule_matches(rule))
        for rule in rules
    ]
    matches = (
        unscanned.select("blob", F.inline_outer(F.array(*match_exprs)))
        .where("rule_version IS NOT NULL")
        .select(
            "blob",
            "rule_version",
            "least",
            F.posexplode_outer("parts").alias("place", "part"),
        )
        .selectExpr(
            "blob",
            "rule_version",
            "place",
            "length(part.gap) AS gap",
            "length(part.match) AS size",
            "length(part.value) >= least AS passes",
        )
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    end = F.when(
        F.col("passes"), F.sum(F.col("gap") + F.col("size")).over(cumulative_window)
    )
    entries = matches.withColumn("end", end).where("passes OR coalesce(place, 0) = 0")
    return entries.selectExpr("blob", "rule_version", "end - size AS start", "end")


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match with the gap before it; their cumulative lengths give the offsets."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern),
        F.regexp_extract_all("text", pattern, 0),
        F.regexp_extract_all("text", pattern, rule.group),
    ).cast("ARRAY<STRUCT<gap: STRING, match: STRING, value: STRING>>")
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.lit(rule.min_length).alias("least"),
        F.when(F.regexp_like("text", pattern), parts).alias("parts"),
    )


def redact(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each run of adjacent or overlapping ``secrets`` with a single placeholder.

    Null texts and texts without secrets are returned unchanged.
    """

    def build_redacted_text(bounds: Column) -> Column:
        # With starts and ends sorted independently, the text to keep lies between each end and the next start.
        def build_segment(start: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(bounds["ends"], index - 1), F.lit(0))
            gap_text = _substring_from_blocks(bounds["blocks"], previous_end, start)
            return F.when(
                (index == 0) | (start > previous_end),
                F.concat(gap_text, F.lit(placeholder)),
            )

        suffix = F.substr(text, (F.array_max(bounds["ends"]) + 1).cast("int"))
        return F.concat(
            F.array_join(F.transform(bounds["starts"], build_segment), ""), suffix
        )

    starts = F.sort_array(secrets["start"])
    ends = F.sort_array(secrets["end"])
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    bounds = F.struct(
        starts.alias("starts"), ends.alias("ends"), blocks.alias("blocks")
    )
    return F.when(
        F.size(secrets) > 0, bind_once(bounds, build_redacted_text)
    ).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a text split into fixed-size ``blocks``.

    Spark locates a character by scanning from the start of the string, so taking a substring of
    the full text for each of many secrets would take quadratic time.
    """
    block_indices = F.sequence(
        (start / _BLOCK_CHARS).cast("int"), (end / _BLOCK_CHARS).cast("int")
    )
    block_text = F.array_join(
        F.transform(block_indices, lambda index: F.get(blocks, index)), ""
    )
    return F.substring(
        block_text, (start % _BLOCK_CHARS + 1).cast("int"), (end - start).cast("int")
    )
