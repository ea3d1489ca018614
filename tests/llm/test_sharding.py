"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

from collections import Counter

from pyspark.sql import functions as F

from seismolake.llm import queries
from seismolake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import DOCS_SCHEMA, collect_sorted_rows


def reference_split(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    bucket_rows = [row for row in rows if row[1].startswith(prefix)]
    if sum(size for _, _, size in bucket_rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in bucket_rows}
    return reference_split(bucket_rows, max_bytes, f"{prefix}0") | reference_split(
        bucket_rows, max_bytes, f"{prefix}1"
    )


def test_only_oversized_buckets_are_split(spark):
    sizes = [500 if doc_id % 10 == 0 else doc_id % 7 for doc_id in range(600)]
    docs_df = spark.createDataFrame(
        [(i, "é" * size) for i, size in enumerate(sizes)], DOCS_SCHEMA
    )
    hashes = docs_df.select("doc_id", F.xxhash64("doc_id")).collect()
    hashed_rows = [(i, f"{value % 2**64:064b}", 2 * sizes[i]) for i, value in hashes]
    assert dict(
        assign_shards(docs_df, 1000)["doc_id", "shard"].collect()
    ) == reference_split(hashed_rows, 1000)


def test_write_preserves_all_rows_and_only_single_row_shards_exceed_limit(
    spark, tmp_path
):
    rows = [(i, "x" * 10) for i in range(40)] + [(1, "copy" * 5)] * 60
    rows += [(None, f"no id {n}") for n in range(30)] + [
        (50, None),
        (51, ""),
        (52, "y" * 5000),
    ]
    conflicting_columns = dict.fromkeys(
        ["hash", "row", "n_bytes", "shard", "depth"], F.lit("mine")
    )
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(conflicting_columns)
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 100)
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    shards = (
        written_df.groupBy("shard")
        .agg(F.sum(F.octet_length("text")), F.count("*"))
        .collect()
    )
    assert [(size, count) for _, size, count in shards if (size or 0) > 100] == [
        (5000, 1)
    ]
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shards)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(
        spark.createDataFrame([], DOCS_SCHEMA), str(tmp_path / "shards"), 100
    ).isEmpty()


def test_query_assigns_each_document_to_exactly_one_shard(spark, data_dir, monkeypatch):
    monkeypatch.setattr(queries, "SHARD_BYTES", 200_000)
    assignments = queries.document_shards(spark, data_dir).collect()
    bytes_by_shard = Counter()
    for row in assignments:
        bytes_by_shard[row.shard] += row.n_bytes
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    assert sorted((row.doc_id,) for row in assignments) == collect_sorted_rows(
        docs_df.select("doc_id")
    )
    assert len(bytes_by_shard) > 1 and max(bytes_by_shard.values()) <= 200_000
