"""Approximate analytics using compact, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.records import has_event_key, ingest_date, extract_locality
from seismolake.operators.events import EVENT_KEY, extract_event_reports
from seismolake.session import materialize

# 2^14 registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Three keys per 64-bit word and six bits per key give a false positive rate of about 0.15 percent.
_KEYS_PER_WORD = 3
_BITS_SET_PER_KEY = 6
_SKETCH_SHARDS = 512


def daily_event_sketches(records: DataFrame) -> DataFrame:
    """Count ``records`` and build a HyperLogLog ``sketch`` of event keys per ingest date."""
    # The length prefix prevents collisions between keys such as ('ab', 'c') and ('a', 'bc').
    key = F.concat_ws(":", F.length("net").cast("string"), *EVENT_KEY)
    return (
        extract_event_reports(records)
        .groupBy(ingest_date())
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(key, _REGISTER_BITS).alias("sketch"),
        )
        .where(F.isnotnull("ingest_date"))
    )


def distinct_events_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct event counts using only the daily sketches."""
    # The unpartitioned window holds only one sketch of at most 16 KB per date.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("ingest_date"))
    return sketches.select(
        "ingest_date",
        "records",
        F.hll_sketch_estimate("sketch").alias("day_events"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_events"),
    )


def lag_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of the lag from a revision to the poll containing it, per ingest date."""
    lag = F.col("generated") - F.col("properties.updated")
    quantiles = F.percentile_approx(
        lag, [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        records.where(F.isnotnull("properties.updated"))
        .groupBy(ingest_date())
        .agg(F.count("*").alias("records"), quantiles.alias("lags"))
        .select("*", F.posexplode("lags").alias("at", "lag_ms"))
        .select(
            "ingest_date",
            F.get(F.lit(list(percentiles)), "at").alias("pct"),
            "records",
            "lag_ms",
        )
    )


def frequent_localities(
    records: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all localities that appear in at least ``min_share`` of the reports.

    No locality below ``min_share - max_error`` is returned. Reports are aggregated into a fixed
    number of shards so that no single task merges every sketch. A sketch with m counters has an
    error of at most 3.5 / m of its reports, and truncating it to the top k items adds 1 / k. The
    total stays below ``max_error / 2``, and the threshold is the midpoint of the tolerance range.
    """
    top_k = math.ceil(4 / max_error)
    n_counters = math.ceil(16 / max_error)
    shards = materialize(
        records.select(extract_locality("properties.place").alias("locality"))
        .where(F.col("locality") != "")
        .withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_SHARDS)))
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k(locality, {top_k}, {n_counters})").alias("top"),
            F.count("*").alias("reports"),
        )
    )
    return (
        shards.select(F.inline("top").alias("locality", "reports"))
        .groupBy("locality")
        .agg(F.sum("reports").alias("reports"))
        .withColumn("total_reports", shards.agg(F.sum("reports")).scalar())
        .where(F.col("reports") >= F.col("total_reports") * (min_share - max_error / 2))
    )


def build_bloom_filter(reports: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of event keys as a table of indexed 64-bit words.

    All bits for a key fall in one word, so building is an aggregation and probing is a join.
    Neither requires the filter to fit on one machine.
    """
    keys = materialize(reports.where(has_event_key()).select(*EVENT_KEY))
    approx_key_count = keys.agg(
        F.approx_count_distinct(F.xxhash64(*EVENT_KEY))
    ).first()[0]
    n_words = F.lit(approx_key_count // _KEYS_PER_WORD + 1).cast("bigint")
    return (
        keys.groupBy(_bloom_word_index(n_words))
        .agg(F.bit_or(_bloom_bit_mask()).alias("bits"))
        .withColumn("words", n_words)
    )


def probe_bloom_filter(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each event for possible membership in a filter from :func:`build_bloom_filter`."""
    metadata = bloom_filter.select("words").first()
    keys = extract_event_reports(records).select(*EVENT_KEY).distinct()
    all_bits_set = (
        F.col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    )
    return (
        keys.select("*", _bloom_word_index(F.lit(metadata.words if metadata else 1)))
        .join(bloom_filter, "word_no", "left")
        .select(*EVENT_KEY, all_bits_set.alias("maybe_loaded"))
    )


def _bloom_word_index(n_words: Column) -> Column:
    return F.pmod(F.xxhash64(*EVENT_KEY), n_words).alias("word_no")


def _bloom_bit_mask() -> Column:
    """Build a key's bit mask, using six-bit chunks of a second hash as bit positions."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64('bits', net, code), {6 * i}) & 63))"
        for i in range(_BITS_SET_PER_KEY)
    )
    return F.expr(" | ".join(bit_exprs))
