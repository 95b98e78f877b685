"""DataFrame helpers shared by the operators: document keys, skew-tolerant joins, and intermediate tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.session import RUNTIME_DEFAULTS, temporary_defaults
from orderloom.sources.scratch import Workspace

MAX_BROADCAST_ROWS = 200_000
SALTS = 1024
SIEVE_WORDS = 1 << 20
# With this many keys, the Bloom filter has a false positive rate of about one in six.
MAX_SIEVED_ROWS = 16 * SIEVE_WORDS

_STEP_CONF_DEFAULTS = {
    # Each step writes its result to shared storage, so its shuffle files can be deleted right after the write.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a scratch workspace for an operator's intermediate tables, which are removed after the ``with`` block."""
    with temporary_defaults(spark, RUNTIME_DEFAULTS | _STEP_CONF_DEFAULTS), Workspace(
        spark
    ) as scratch:
        yield scratch


def string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def document_key(*extra_columns: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        "doc_id", F.xxhash64(string_or_empty("text"), *extra_columns).alias("content")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to a materialized ``lookup`` with one narrow row per key.

    A lookup too large to broadcast uses a salted join, with the salt derived from the column ``spread_by``. Each
    lookup row is replicated only for the salts that occur with its key.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(on), how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that cannot. ``on`` must have the same type in both.

    Uses a blocked Bloom filter: each key sets three bits in one of ``SIEVE_WORDS`` longs, which are broadcast.
    """
    key_hash = F.xxhash64(on)
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = [
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        for shift in (46, 52, 58)
    ]
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def join_wide(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose rows contain full texts, to a narrow, materialized ``lookup`` (inner, left or left anti).

    A small lookup is broadcast. For a larger one, only rows that pass its Bloom filter are shuffled, at the cost of
    a second scan if unmatched rows are needed. All rows are shuffled only if the lookup would saturate the filter.
    """
    lookup_count = lookup.count()
    if lookup_count <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), on, how)
    if lookup_count > MAX_SIEVED_ROWS:
        return df.join(lookup, on, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup, on)
    joined = candidates.join(lookup, on, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def exclude_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in the materialized table ``keys``."""
    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return join_wide(packed, keys.select("key"), "key", "left_anti").select("row.*")


def join_one_document_per_key(
    docs: DataFrame, key: Column, keys: DataFrame
) -> DataFrame:
    """Join each row of the materialized table ``keys`` to one matching document, added as the struct ``row``."""
    matched = join_wide(
        docs.select(F.struct("*").alias("row"), key.alias("key")), keys, "key"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        matched.withColumn("_turn", row_number).where(F.col("_turn") == 1).drop("_turn")
    )
