"""Content fingerprints for detecting input that a job has already received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> Column:
    """Return an aggregate expression that hashes a set of distinct rows to an order-independent string."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    return F.expr(f"concat_ws('-', count(*), hex(bit_xor(xxhash64({hash_args}))))")
