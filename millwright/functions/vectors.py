"""Validation and distance expressions for embedding vectors."""

from __future__ import annotations

EMBEDDING_SIZE = 64


def is_valid_vector(vector: str, size: int = EMBEDDING_SIZE) -> str:
    """Check whether a vector is non-zero and has exactly ``size`` finite, non-null elements."""
    # array_contains returns null instead of false when the array contains a null.
    return f"""coalesce(
        size({vector}) = {size}
        AND NOT array_contains({vector}, float('NaN'))
        AND greatest(array_max({vector}), -array_min({vector})) NOT IN (0, float('Infinity')),
        false)"""


def angle_between(a: str, b: str) -> str:
    """Return the angle in radians between two valid, non-zero vectors."""

    def dot(x: str, y: str) -> str:
        return f"aggregate(zip_with({x}, {y}, (p, q) -> double(p) * q), 0D, (sum, p) -> sum + p)"

    return (
        f"acos(greatest(-1, least(1, {dot(a, b)} / sqrt({dot(a, a)} * {dot(b, b)}))))"
    )
