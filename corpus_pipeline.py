"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including extra columns with any name. Text is never
truncated. Null and empty texts pass through every stage and produce no tokens, duplicate rows are
removed in the second stage, rows with a null id are never treated as duplicates, and empty input
produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm.bpe import BytePairCodec
from seismolake.llm.decontamination import drop_contaminated
from seismolake.llm.minhash import drop_near_duplicates
from seismolake.llm.passages import remove_repeated_passages
from seismolake.llm.queries import (
    TOKENIZER_FILE,
    read_corpus_table,
    train_toxicity_model,
)
from seismolake.llm.toxicity import drop_toxic
from seismolake.session import staged, stored


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop documents this leaves blank."""
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("others"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(F.length("text"))
    row = F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered = deduped.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding or overwriting the ``token_ids`` and ``n_tokens`` columns."""
    encoded = docs.withColumn(
        "token_ids", BytePairCodec(spark, TOKENIZER_FILE).encode("text")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in cleaning_stages:
            # Release the previous staging table as soon as the next one is written.
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return stored(final_stage(spark, docs, sf_dir))
