"""Deterministic, hash-based train/holdout split."""

from tablewash.functions.quoting import identifier

HOLDOUT_MODULUS = 5


def held_out(key: str, seed: int = 0) -> str:
    """Return a SQL predicate that holds out about 20% of keys. Assignments are stable as the table grows."""
    return f"pmod(xxhash64({seed:d}L, {identifier(key)}), {HOLDOUT_MODULUS}) = 0"
