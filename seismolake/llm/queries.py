"""Queries that run each corpus operator on a data directory with production parameters.

Each ``*_SQL`` constant is a brute-force DuckDB reference implementation for the query below it.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm.batches import apply_arrow_udf
from seismolake.llm.bpe import BytePairCodec
from seismolake.llm.decontamination import benchmark_overlap
from seismolake.llm.embeddings import near_duplicate_vectors
from seismolake.llm.html_text import with_main_text
from seismolake.llm.minhash import near_duplicate_groups
from seismolake.llm.passages import remove_repeated_passages
from seismolake.llm.sharding import write_shards
from seismolake.llm.toxicity import ToxicityModel, fit_toxicity
from seismolake.llm.urls import apply_url_rules
from seismolake.session import new_scratch_path
from seismolake.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_BYTES = 16 * 2**20
URL_RULES = """
    VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT pairs.doc_id, other
    FROM (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
    ) pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over 4-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and read back their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = write_shards(docs, new_scratch_path(spark, "shards"), SHARD_BYTES)
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return shards.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and group at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL SELECT item_id, text, true FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, is_item, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM runs doc JOIN runs item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlap = benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


URL_RULE_MATCHES_SQL = f"""
WITH parts AS (
    SELECT page_id, translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule
FROM parts LEFT JOIN ({URL_RULES}) rules(suffix, prefix, verdict)
    ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on the rules matching it or its aliases."""
    rules = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn(
        "has_repeats", F.col("n_removed") > 0
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        train_toxicity_model(spark, docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            "passages",
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, TOKENIZER_FILE)
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode("text").alias("token_ids")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        apply_arrow_udf(_hash_token_ids, "string", "token_ids").alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], "string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
