"""Deterministic pseudo-random values derived from a seed and a key.

Unlike ``rand()``, a row gets the same value regardless of cluster, row order or task retries.
Different salts produce independent values.
"""

from __future__ import annotations

from millwright.functions.text import string_literal

DEFAULT_SEED = 42


def seeded_hash(key: str, seed: int, salt: str) -> str:
    """Return a 64-bit hash for sorting rows in pseudo-random order."""
    return f"xxhash64({int(seed)}L, {string_literal(salt)}, {key})"


def random_int_between(low: int, high: int, key: str, seed: int, salt: str) -> str:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return (
        f"CAST({low} + pmod({seeded_hash(key, seed, salt)}, {high - low + 1}) AS INT)"
    )


def bernoulli_trial(probability: float, key: str, seed: int, salt: str) -> str:
    """Return a predicate that is true for each key with the given probability."""
    num_buckets = 2**40
    return f"(pmod({seeded_hash(key, seed, salt)}, {num_buckets}) < {int(probability * num_buckets)})"
