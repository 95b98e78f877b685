"""Fixed-size fingerprints and checksums for row sets of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def build_fingerprint_aggs(*columns: str) -> list[Column]:
    """Build two aggregates that form an order-independent 128-bit fingerprint of a group's rows.

    The rows must be distinct. Sets can then be compared without collecting them into a single row.
    """
    return [
        F.bit_xor(F.xxhash64(F.lit(name), *columns)).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]


def checksum(rows: DataFrame) -> str:
    """Return a checksum of all rows, including duplicates, independent of storage location and row order."""
    row_hash = F.xxhash64(*rows.columns)
    return " ".join(
        map(
            str,
            rows.agg(
                F.count("*"), F.sum(row_hash % 2**20), F.bit_xor(row_hash)
            ).first(),
        )
    )
