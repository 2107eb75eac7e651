"""SQL string builders for safely quoted literals and reusable expressions."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase


def quoted(*texts: str) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    # Escape dollar signs too, or Spark's variable substitution would replace `${name}` with a config value.
    escapes = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
    return ", ".join(f"'{text.translate(escapes)}'" for text in texts)


def ascii_lower(expr: str) -> str:
    """Build SQL that lowercases ASCII letters; `lower` spends seconds per JVM loading Unicode tables."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def lookup(key_expr: str, mapping: Mapping[str, str]) -> str:
    """Build a SQL CASE expression that looks up `key_expr` in `mapping`, yielding null for missing keys."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {cases} END"


def set_fingerprint(values: str, over_clause: str = "") -> str:
    """Build a SQL aggregate that computes an order-independent 128-bit hash of `values` for a group of any size.

    If `over_clause` is given, the hash is computed over that window instead.
    """
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {values}) AS DECIMAL(20, 0))) {over_clause}"
        for seed in (1, 2)
    )
    return f"concat_ws(' ', {', '.join(hash_sums)})"
