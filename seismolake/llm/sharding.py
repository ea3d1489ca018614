"""Size-bounded sharding using extendible hashing.

A bucket holds the rows whose key hashes start with its prefix. Only buckets over the size limit are
split, on the next bit, so all other shards stay stable as the corpus grows (Fagin, Nievergelt,
Pippenger and Strong, 1979). The directory is a table computed from row hashes and sizes alone.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.operators.ordered import row_number, with_running_aggregates
from seismolake.session import scratch_tables, stored

_HASH_BITS = 63
# Extra bits examined per pass, beyond what uniformly filled buckets would need.
_SPARE_BITS = 4


def assign_shards(
    df: DataFrame, max_bytes: int, key: str = "doc_id", payload: str = "text"
) -> DataFrame:
    """Add a ``shard`` column such that no shard's total ``payload`` size exceeds ``max_bytes``.

    A shard is named ``b`` followed by its prefix bits. Rows with the same key cannot be split by
    hash; if together they exceed the limit, they go to overflow pages such as ``b0110-2``. A single
    oversized row is never split and gets its own page. Null payloads count as zero bytes, rows with
    a null key are hashed by payload, and an existing ``shard`` column is overwritten.
    """
    row_hash = F.when(F.col(key).isNull(), F.xxhash64(payload)).otherwise(
        F.xxhash64(key)
    )
    sized = df.select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(row_hash, 64 - _HASH_BITS).alias("hash"),
        F.zeroifnull(F.octet_length(payload)).cast("bigint").alias("n_bytes"),
    )
    directory = build_shard_directory(sized.select("hash", "n_bytes"), max_bytes)
    is_oversized = F.col("total") > max_bytes
    min_depth, has_overflow = directory.agg(
        F.min("depth"), F.bool_or(is_oversized)
    ).first()
    # Every bucket prefix has at least min_depth bits, so use those as the directory join key.
    slot_depth = F.lit(min_depth or 0)
    entries = directory.withColumn("slot", _hash_prefix("least", slot_depth))
    bucketed = (
        sized.withColumn("slot", _hash_prefix("hash", slot_depth))
        .join(entries, "slot")
        .where(_hash_prefix("hash", F.col("depth")) == F.col("prefix"))
        .withColumn("shard", F.expr("concat('b', lpad(bin(prefix), depth, '0'))"))
    )
    sharded = bucketed.where(~is_oversized).select("row", "shard")
    if has_overflow:
        sharded = sharded.union(
            _assign_overflow_pages(bucketed.where(is_oversized), max_bytes)
        )
    row = F.col("row").withField("shard", F.col("shard"))
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, max_bytes: int, key: str = "doc_id", payload: str = "text"
) -> DataFrame:
    """Write one Parquet file per ``assign_shards`` shard to a new directory and read them back."""
    sharded = assign_shards(df, max_bytes, key, payload)
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", key)
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def build_shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``depth``, ``prefix`` and ``total`` bytes of each non-empty bucket.

    ``sizes`` holds the ``hash`` and ``n_bytes`` of each row. Each pass resolves several prefix
    bits, and later passes process only the rows of buckets that are still oversized.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with scratch_tables(sizes.sparkSession) as store:
        sizes, buckets, resolved_depth = store(sizes), [], -1
        largest_bucket_bytes = sizes.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
        while largest_bucket_bytes is not None:
            depth = min(
                resolved_depth
                + (largest_bucket_bytes // max_bytes).bit_length()
                + _SPARE_BITS,
                _HASH_BITS,
            )
            tree = store(
                _build_prefix_tree(sizes, resolved_depth + 1, depth, max_bytes)
            )
            buckets.append(tree.where("parent_splits AND NOT splits"))
            oversized = tree.where(F.col("splits") & (F.col("depth") == depth))
            matches_prefix = _hash_prefix("hash", F.lit(depth)) == F.col("prefix")
            sizes, resolved_depth = sizes.join(oversized, matches_prefix, "semi"), depth
            largest_bucket_bytes = oversized.agg(F.max("total")).first()[0]
        directory = reduce(DataFrame.union, buckets).drop("splits", "parent_splits")
        return stored(directory.hint("rebalance"))


def _hash_prefix(hash_col: str, depth: Column) -> Column:
    return F.call_function("shiftright", F.col(hash_col), _HASH_BITS - depth)


def _build_prefix_tree(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return each prefix in the depth range, its size, and whether it and its parent must split."""
    leaves = sizes.groupBy(_hash_prefix("hash", F.lit(max_depth))).agg(
        F.sum("n_bytes").alias("total"),
        F.max("n_bytes").alias("largest_row"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    nodes = (
        leaves.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy("depth", _hash_prefix("least", F.col("depth")).alias("prefix"))
        .agg(
            F.sum("total").alias("total"),
            F.max("largest_row").alias("largest_row"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    splits = (F.col("total") > max_bytes) & (F.col("least") < F.col("greatest"))
    parent_splits = (F.sum("total").over(sibling_window) > max_bytes) & (
        F.min("least").over(sibling_window) < F.max("greatest").over(sibling_window)
    )
    is_root = F.col("depth") == 0
    return nodes.withColumns(
        {"splits": splits, "parent_splits": is_root | parent_splits}
    )


def _assign_overflow_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    df = stored(df.withColumn("copy", F.monotonically_increasing_id()))
    numbered = with_running_aggregates(
        df, ["hash"], ["n_bytes", "copy"], number=row_number()
    )
    page = F.expr(f"(number - 1) div greatest({max_bytes} div largest_row, 1)")
    return numbered.select("row", F.concat_ws("-", "shard", page).alias("shard"))
