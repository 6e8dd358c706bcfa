"""Hash expressions for ids and groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_hash(text: Column | str) -> Column:
    """Hash a string id to the signed 32-bit key used in ratings and models. Return null for null input.

    Uses Java's `String.hashCode` (h = 31 * h + unit over UTF-16 code units), not Spark's `hash`.
    """
    return F.when(
        F.isnotnull(text),
        F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast("int"),
    )


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct rows into a row count `n` and an order-independent 128-bit digest.

    The digest is partially aggregated before the shuffle, so sets of any size can be compared without collecting them.
    """
    high, low = (F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    return F.struct(F.count("*").alias("n"), high.alias("high"), low.alias("low"))
