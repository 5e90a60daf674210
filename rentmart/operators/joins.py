"""Equi-joins that tolerate key skew on one side.

If the other side is within the session's broadcast threshold, Spark broadcasts it and nothing is
shuffled. Otherwise the hot keys are counted and *salted*: their rows are distributed across many
tasks, and the matching rows are replicated to each. Adaptive query execution (AQE) is not enough,
since it does not split a skewed join whose input comes directly from a deduplication or aggregate.

Salts are deterministic column hashes, so a retried task partitions its rows the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.operators.frames import estimate_size_bytes
from rentmart.runtime.session import get_shuffle_partitions

ROWS_PER_SALT_CONF_KEY = "spark.rentmart.rowsPerSalt"
ROWS_PER_SALT = 20_000
MANY_TO_MANY_ROWS_PER_SALT = 128
# Caps the broadcast list of hot keys. Any key left out holds less than 1/4096 of the rows and is
# joined without salting.
HOT_KEY_SLOTS = 4096
SALTS_PER_PARTITION = 4
# Caps the broadcast bitmap that ``semi_join`` uses as a prefilter: 64 million bits in 64-bit words.
BITMAP_WORDS = 1 << 20

_SALT_COL = "_salt"
_NUM_SALTS_COL = "_salts"


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``dimension`` that has one row, or a few, per join key.

    ``spread_by`` names the columns hashed into the salt, such as a row id; they should vary within
    a key. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Finding hot keys takes a
    second pass over ``df``. If that is expensive, pass a cheaper DataFrame with a similar key
    distribution as ``keys_like``. It affects only partition balance, never the result.
    """
    keys = _as_list(on)
    if _fits_broadcast(dimension):
        return df.join(dimension, keys, how)
    hot_keys = _find_hot_keys(
        df if keys_like is None else keys_like, keys, _rows_per_salt(df)
    )
    salted_df, replicated_df = _salt_join_inputs(
        df, dimension, keys, spread_by, hot_keys
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(
        _SALT_COL, _NUM_SALTS_COL
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``. Intended for joins where few rows match.

    Keys too large to broadcast are first hashed into a fixed-size bitmap. This drops most unmatched
    rows before the shuffle, so little more than the result is shuffled for the exact join.
    """
    if not _fits_broadcast(keys_df):
        hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
        word_index = F.expr(f"pmod({hash_sql} >> 6, {BITMAP_WORDS})")
        bit_mask = F.expr(f"1L << int({hash_sql} & 63)")
        bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        df = df.join(F.broadcast(bitmap), is_bit_set, "left_semi")
    return df.join(keys_df, keys_df.columns, "left_semi")


def left_join_children(
    parents: DataFrame, children: DataFrame, on: str | Sequence[str], *, child_key: str
) -> DataFrame:
    """Left-join ``parents`` to their ``children``, one-to-many. ``child_key`` must not be null."""
    keys = _as_list(on)
    if _fits_broadcast(children):
        return parents.join(children, keys, "left")
    hot_keys = _find_hot_keys(children, keys, _rows_per_salt(children))
    salted_df, replicated_df = _salt_join_inputs(
        children, parents, keys, child_key, hot_keys
    )
    # A parent with a hot key always has children, so its unmatched replicas are spurious rows.
    is_unmatched_replica = F.col(_NUM_SALTS_COL).isNotNull() & F.col(child_key).isNull()
    return (
        replicated_df.join(salted_df, [*keys, _SALT_COL], "left")
        .filter(~is_unmatched_replica)
        .drop(_SALT_COL, _NUM_SALTS_COL)
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str | Sequence[str],
) -> DataFrame:
    """Inner-join DataFrames that may both have duplicate keys, and so may fan out heavily.

    Input size does not predict the cost of this join. Hot keys are therefore always salted, and
    the number of partitions is fixed so that AQE does not coalesce them.
    """
    keys = _as_list(on)
    hot_keys = _find_hot_keys(
        left, keys, min(MANY_TO_MANY_ROWS_PER_SALT, _rows_per_salt(left))
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_df, replicated_df = (
        side.repartition(num_partitions, *keys, _SALT_COL)
        for side in _salt_join_inputs(left, right, keys, spread_by, hot_keys)
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL]).drop(
        _SALT_COL, _NUM_SALTS_COL
    )


def _find_hot_keys(df: DataFrame, keys: list[str], rows_per_salt: int) -> DataFrame:
    """Return the most frequent keys and the number of salts each one needs."""
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_max_salts(df)))
    return F.broadcast(
        df.filter(_keys_not_null(keys))
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
        .limit(HOT_KEY_SLOTS)
        .select(*keys, num_salts.alias(_NUM_SALTS_COL))
    )


def _salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    spread_by: str | Sequence[str],
    hot_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``skewed_df`` row, and replicate each ``other_df`` row once per salt of its key."""
    # Rows with a null join key never match, so they can go to any partition.
    num_salts = F.when(
        _keys_not_null(keys), F.coalesce(_NUM_SALTS_COL, F.lit(1))
    ).otherwise(_max_salts(skewed_df))
    salt = F.pmod(F.xxhash64(*_as_list(spread_by)), num_salts)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(_NUM_SALTS_COL, F.lit(1)) - 1)
    )
    return (
        skewed_df.join(hot_keys, keys, "left")
        .withColumn(_SALT_COL, salt)
        .drop(_NUM_SALTS_COL),
        other_df.join(hot_keys, keys, "left").withColumn(_SALT_COL, exploded_salts),
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def _keys_not_null(keys: list[str]) -> Column:
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _max_salts(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _rows_per_salt(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_SALT_CONF_KEY, str(ROWS_PER_SALT)))


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
