"""Hash expressions for row fingerprints, bucketing and PII pseudonymisation."""

from pyspark.sql.types import AtomicType, StructType

from tierflow.functions.sql import literal, quoted

FINGERPRINT_COLUMNS = ("_print_high", "_print_low")

# The bucket count determines the layout of stored tables, so changing it requires a rebuild.
_BUCKETS = 32


def row_hash(schema: StructType, seed: int = 0, prefix: str = "") -> str:
    """Return SQL for a 64-bit hash of columns, or of struct fields if ``prefix`` is ``"struct."``.

    Spark's hash functions skip nulls, so each value is hashed with a null indicator and nested
    values are serialised to JSON first.
    """
    hash_inputs = []
    for field in schema:
        column = prefix + quoted(field.name)
        value_expr = (
            column if isinstance(field.dataType, AtomicType) else f"to_json({column})"
        )
        hash_inputs.append(f"{column} IS NULL, {value_expr}")
    return f"xxhash64({seed}, {', '.join(hash_inputs)})"


def fingerprint(schema: StructType, prefix: str = "") -> list[str]:
    """Return SQL for the two ``FINGERPRINT_COLUMNS``, which form a 128-bit row fingerprint.

    The probability of any collision among 10^12 distinct rows is about 10^-15.
    """
    return [
        f"{row_hash(schema, seed, prefix)} AS {alias}"
        for seed, alias in enumerate(FINGERPRINT_COLUMNS)
    ]


def bucket(key: str) -> str:
    """Return SQL that hashes ``key`` into one of a fixed number of buckets."""
    return f"pmod(xxhash64({key}), {_BUCKETS})"


def pseudonymise(secret: str, value: str) -> str:
    """Return SQL for a deterministic pseudonym: the SHA-256 hex digest of ``secret:value``."""
    return f"sha2(concat({literal(secret + ':')}, string({value})), 256)"
