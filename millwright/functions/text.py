"""String helpers for SQL quoting, tokenization, and formatting names and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def string_literal(text: str) -> str:
    """Quote text as a SQL literal. Dollar signs are escaped to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{column.replace('`', '``')}`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an exact-match IN predicate over strings. An empty list yields false."""
    literals = ", ".join(string_literal(choice) for choice in choices)
    return f"({value} IN ({literals}))" if literals else "false"


def case_when(
    value: str, mapping: Mapping[str, object], otherwise: object = "NULL"
) -> str:
    """Build a CASE expression that maps the string in ``value`` to a SQL expression or number."""
    cases = " ".join(
        f"WHEN {string_literal(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def terms(text: str) -> str:
    """Tokenize text into lowercase alphanumeric terms, so 'AB-6208' and 'ab 6208' match."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{N}}]+', 0)"


def term_counts(sorted_terms: str) -> str:
    """Return an array of ``(term, term_count)`` from a sorted term array, without a shuffle."""
    # Run-length encode: each count is the difference between consecutive run end positions.
    run_ends = f"""filter(transform({sorted_terms}, (term, i) -> i + 1),
                      n -> NOT {sorted_terms}[n - 1] <=> get({sorted_terms}, n))"""
    counts = f"""transform(ends, (n, i) -> struct(
        {sorted_terms}[n - 1] AS term, bigint(n - coalesce(get(ends, i - 1), 0)) AS term_count))"""
    # The single-element array binds the run ends to a lambda variable, so they are evaluated once.
    return f"transform(array({run_ends}), ends -> {counts})[0]"


def registry_name(equipment_id: str, equipment_type: str) -> str:
    """Build an asset's name as used in the asset registry, such as 'P-7-Slurry-Pump'."""
    return f"concat({equipment_id}, '-', replace({equipment_type}, '_', '-'))"


def sensor_label(sensor_type: str) -> str:
    """Convert a sensor type to a display label: 'vibration_mm_s' becomes 'Vibration'."""
    return f"initcap(replace(regexp_replace({sensor_type}, '_(mm_s|c|bar|a)$', ''), '_', ' '))"


def format_serial_id(prefix: str, number: str) -> str:
    """Format a zero-padded id such as 'MAN-0042'. Numbers over four digits are not truncated."""
    return f"format_string('%s-%04d', {prefix}, {number})"
