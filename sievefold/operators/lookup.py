"""Key frequency counts and lookup joins that handle data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.session import get_shuffle_partitions

ROWS_PER_SALT = 10_000
# A key outside the top MAX_HOT_KEYS has under 1 / MAX_HOT_KEYS of the rows and needs no salting.
MAX_HOT_KEYS = 10_000


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row count `n` for each non-null key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_col: str,
    frequencies: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which must have one row per key and can be any size.

    Rows with a hot key are salted by `id_col`, and the matching lookup row is replicated for each
    salt. Only the hot key hashes are broadcast; Spark picks the join strategy for `lookup_df` by
    its size. Pass the `count_by_key` result for `df` as `frequencies` to avoid recomputing it.
    """
    if frequencies is None:
        frequencies = count_by_key(df, key)
    key_hash = F.xxhash64(key).alias("_digest")
    num_partitions = F.lit(get_shuffle_partitions(df.sparkSession))
    hot_keys_df = F.broadcast(
        frequencies.filter(F.col("n") > rows_per_slice)
        .select(key_hash, "n")
        .orderBy(F.desc("n"), "_digest")
        .limit(MAX_HOT_KEYS)
        .groupBy("_digest")
        .agg(
            F.least(F.ceil(F.sum("n") / rows_per_slice), num_partitions).alias(
                "_slices"
            )
        )
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(hot_keys_df, "_digest", "left")
            .fillna({"_slices": 1})
        )

    # Null keys never match, so they can take any salt and spread across all partitions.
    id_hash = F.xxhash64(id_col)
    salt = F.when(F.col(key).isNull(), id_hash).otherwise(F.pmod(id_hash, "_slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    left_df = with_salt_count(df).withColumn("_slice", salt).drop("_digest", "_slices")
    right_df = (
        with_salt_count(lookup_df)
        .withColumn("_slice", all_salts)
        .drop("_digest", "_slices")
    )
    return left_df.join(right_df, [key, "_slice"], "left").drop("_slice")


def with_key_frequency(
    df: DataFrame, key: str, id_col: str, output_col: str
) -> DataFrame:
    """Add the frequency of each row's key, including the row itself. Null keys get null."""
    counts_df = count_by_key(df, key)
    return salted_left_join(
        df,
        counts_df.withColumnRenamed("n", output_col),
        key,
        id_col,
        frequencies=counts_df,
    )


def with_stored_frequency(
    df: DataFrame, counts_df: DataFrame, key: str, id_col: str, output_col: str
) -> DataFrame:
    """Add key frequencies from a stored `count_by_key` result. Null and unseen keys default to 1."""
    joined_df = salted_left_join(
        df, counts_df.select(key, F.col("n").alias(output_col)), key, id_col
    )
    return joined_df.fillna({output_col: 1})
