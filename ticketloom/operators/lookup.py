"""Skew-aware joins for data with hot keys, such as a bot's ticket or a service account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the number of salted keys to bound the size of the broadcast list (12 bytes per key).
# Any key beyond the cap accounts for less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 2_000
MAX_SALTS = 4_096

# Settings tables up to this size are broadcast even when automatic broadcast joins are disabled.
MAX_SETTINGS_BROADCAST_BYTES = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_if_tiny(settings: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small settings table, since its few keys would cause a heavily skewed shuffle."""
    return (
        F.broadcast(settings)
        if estimate_size_bytes(settings) <= MAX_SETTINGS_BROADCAST_BYTES
        else settings
    )


def hint_hash_join(build_df: DataFrame) -> DataFrame:
    """Hint a hash join on a narrow ``build_df`` to avoid sorting, and possibly spilling, the much larger side."""
    return build_df if fits_broadcast(build_df) else build_df.hint("shuffle_hash")


def _salt_counts(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key in ``df`` and the number of salt buckets it needs."""
    return (
        df.groupBy(F.xxhash64(*join_keys).alias("_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key", f"int(least(count div {ROWS_PER_SALT} + 1, {MAX_SALTS})) as _salts"
        )
    )


def _add_salt(
    df: DataFrame,
    join_keys: Sequence[str],
    salt_counts: DataFrame,
    salt_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``salt_col`` by hashing ``spread_by`` or, if that is empty, replicate each row for every salt of its key.

    Salts are deterministic, so a retried task sends each row to the same partition.
    """
    num_salts = F.coalesce("_salts", F.lit(1))
    if spread_by:
        salt = F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    else:
        salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    with_counts = df.withColumn("_key", F.xxhash64(*join_keys)).join(
        F.broadcast(salt_counts), "_key", "left"
    )
    return with_counts.withColumn(salt_col, salt).drop("_key", "_salts")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    sized_as: DataFrame | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, spreading hot keys across tasks.

    ``lookup_df`` is broadcast if it is small enough. Otherwise the rows of each hot key are salted with
    a hash of ``spread_by``, which must vary within the key, and only the lookup rows for those keys
    are replicated. ``how`` is inner, left, left_semi or left_anti.

    The optimizer overestimates join output, so ``sized_as`` can supply a table known to be at least
    as large as ``lookup_df`` for the size check. Detecting hot keys requires a scan of ``df``;
    ``counted_in`` can supply a table with the same hot keys that is cheaper to read.
    """
    if fits_broadcast(lookup_df if sized_as is None else sized_as):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salt_counts = _salt_counts(df if counted_in is None else counted_in, join_keys)
    salted = _add_salt(df, join_keys, salt_counts, "_salt", spread_by)
    replicated = _add_salt(lookup_df, join_keys, salt_counts, "_salt")
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def prefilter(
    df: DataFrame, keys_df: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Semi-join ``df`` to the distinct keys in ``keys_df``, avoiding a shuffle if they can be broadcast.

    If keys may be skewed, pass columns that vary within a key as ``spread_by``.
    """
    if spread_by or fits_broadcast(keys_df):
        return lookup(df, keys_df, keys_df.columns, "left_semi", spread_by)
    return df.join(keys_df, keys_df.columns, "left_semi")


def join_skewed(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames of distinct rows, either of which may have hot keys."""
    left_salt_cols, right_salt_cols = (
        [name for name in df.columns if name not in join_keys] for df in (left, right)
    )
    if fits_broadcast(right):
        return lookup(left, right, join_keys, "inner", left_salt_cols)
    salt_counts = _salt_counts(right, join_keys)
    replicated = _add_salt(left, join_keys, salt_counts, "_part")
    salted = _add_salt(right, join_keys, salt_counts, "_part", right_salt_cols)
    return lookup(
        replicated,
        salted,
        [*join_keys, "_part"],
        "inner",
        left_salt_cols,
        sized_as=right,
    ).drop("_part")
