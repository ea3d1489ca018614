"""Detect toxic passages as maximum-scoring segments of token log-odds.

Each word is scored by its log-odds in toxic versus clean text, smoothed by a Dirichlet prior. All
maximal segments of those scores are found in linear time (Ruzzo and Tompa, 1999). In a clean text
of n words, the expected number of segments scoring at least s is about K n exp(-lambda s), an
extreme-value law (Karlin and Altschul, 1990). A passage is significant if this E-value is small,
and the summed surprise of a text's passages is calibrated into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    matrix_to_list_array,
    apply_arrow_udf,
    records,
)
from seismolake.llm.words import ALPHANUMERIC, Words, mix64
from seismolake.session import scratch_tables

_FOLDS = 3
# Each word yields a full-word token and prefix tokens, so unseen inflections are also scored.
_STEM_BYTES = (4, 6)
# Dirichlet pseudocount per token, split between the classes in proportion to their word totals.
_PRIOR_COUNT = 1.0
# A token is significant if its log-likelihood ratio against the null hypothesis "odds ratio <= 3"
# reaches the threshold. All others are pooled, since they reflect language and topic, not abuse.
_NEUTRAL_ODDS = 3.0
_SIGNIFICANCE_THRESHOLD = 7.0
_WORD_OCCURRENCE_SCHEMA = "word bigint, prefix bigint, context bigint, seen_in tinyint"
# Count the vocabulary one hash slice at a time, so only that slice's shuffle data is on disk.
_SLICES = 3
_CLASS_TOTALS_KEY = 0
_SEGMENTS_SCHEMA = "struct<n_words: bigint, segments: array<struct<start: int, stop: int, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted significant ``tokens``, their ``log_odds`` and the segment calibration parameters.

    Any other word scores ``background``. ``rate`` and ``decay`` are Karlin-Altschul K and lambda.
    """

    tokens: list[int]
    log_odds: list[float]
    background: float
    rate: float = 1.0
    decay: float = 1.0
    significance: float = 0.05
    intercept: float = -4.0
    slope: float = 2.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and the toxic ``passages`` for each row's ``text``.

        A passage has zero-based ``start`` and ``stop`` code point offsets, a log-odds ``score``
        and a ``surprise``: the negative log of its E-value in a clean text of the same length.
        Null and empty texts get no passages and the lowest score. Rows are scored independently,
        and existing columns with the output names are replaced.
        """
        lexicons = docs.sparkSession.sparkContext.broadcast([self._lexicon()])
        segment_result = apply_arrow_udf(
            partial(_find_segments_batch, lexicons), _SEGMENTS_SCHEMA, "text"
        )
        df = docs.select(F.struct("*").alias("row"), segment_result.alias("found"))
        df = df.select("row", self._significant(F.col("found")).alias("passages"))
        score = 1 / (
            1 + F.exp(-self.intercept - self.slope * _evidence_score(F.col("passages")))
        )
        row = (
            F.col("row")
            .withField("score", score)
            .withField("passages", F.col("passages"))
        )
        return df.select(row.alias("row")).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        field_types = {"tokens": "array<bigint>", "log_odds": "array<double>"}
        schema = ", ".join(
            f"{name} {field_types.get(name, 'double')}" for name in vars(self)
        )
        spark.createDataFrame([vars(self)], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**spark.read.parquet(path).first().asDict())

    def _lexicon(self) -> tuple[np.ndarray, np.ndarray, float]:
        return np.array(self.tokens, np.int64), np.array(self.log_odds), self.background

    def _significant(self, segment_result: Column) -> Column:
        log_expected_count = F.log(self.rate * segment_result["n_words"])
        segments = F.transform(
            segment_result["segments"],
            lambda segment: segment.withField(
                "surprise", self.decay * segment["score"] - log_expected_count
            ),
        )
        return F.filter(
            segments,
            lambda segment: segment["surprise"] >= -math.log(self.significance),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    max_tokens: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_labels`` ids are sampled by hash, and the model keeps at most the ``max_tokens``
    most significant tokens; both are broadcast. Calibration uses out-of-fold scores, deduplicated
    by text and label. Null ids and labels are ignored, and an id with both labels is treated as
    toxic. Unless both classes have examples, no token is significant and the model flags nothing
    as toxic.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    with scratch_tables(spark) as store:
        sample = F.broadcast(store(_sample_labels(labels, max_labels)))
        examples = (
            docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")
        )
        slices = [
            store(_count_words(examples, slice_index)) for slice_index in range(_SLICES)
        ]
        token_counts = store(_aggregate_token_counts(reduce(DataFrame.union, slices)))
        *fold_models, model = (
            _fit_log_odds(token_counts, i, max_tokens) for i in range(_FOLDS + 1)
        )
        if not model.tokens:
            return model
        lexicons = spark.sparkContext.broadcast(
            [fold_model._lexicon() for fold_model in fold_models]
        )
        segment_result = apply_arrow_udf(
            partial(_find_segments_batch, lexicons), _SEGMENTS_SCHEMA, "text"
        )
        scored = examples.select(
            F.sha2("text", 256).alias("digest"), "toxic", segment_result.alias("found")
        )
        return _calibrate_model(model, store(scored.distinct().drop("digest")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    scored = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored.where(F.col("score") < threshold).select("row.*")


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[tuple[int, int, float]]:
    """Return the start, stop and score of all maximal segments, in order.

    Words at ``positions`` have the positive ``scores``, and all others the negative ``background``.
    Each stack entry links to the last one with a lower starting cumulative score, which keeps the
    scan linear.
    """
    stack, excess_score = [], 0.0
    for position, score in zip(positions, scores):
        start, low = position, excess_score + position * background
        high, prev_index = low + score, len(stack) - 1
        excess_score += score - background
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= high:
                break
            merge_index = prev_index
            start, _, low, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, position + 1, low, high, prev_index))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ids with the smallest hashes, prefiltering by hash to keep the sort small."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg((F.max("toxic") == 1).alias("toxic"))
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        valid_labels.where(sample_key * valid_labels.count() <= 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )


def _count_words(examples: DataFrame, number: int) -> DataFrame:
    """Count each word in slice ``number`` by class, with each fold held out and over all folds.

    Duplicate texts are not independent evidence, so a word counts once per label and distinct
    context (its previous and next word).
    """

    def count_contexts(toxic: bool, held_out_fold: int) -> Column:
        mask = sum(
            _fold_label_bit(fold, toxic)
            for fold in range(_FOLDS)
            if fold != held_out_fold
        )
        return F.count_if(F.col("seen_in").bitwiseAND(mask) != 0)

    toxic, clean = (
        F.array([count_contexts(label, i) for i in range(_FOLDS + 1)])
        for label in (True, False)
    )
    return (
        examples.mapInArrow(
            partial(_collect_word_occurrences, number), _WORD_OCCURRENCE_SCHEMA
        )
        .groupBy("word", "prefix", "context")
        .agg(F.bit_or("seen_in").alias("seen_in"))
        .groupBy("word", "prefix")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
    )


def _aggregate_token_counts(word_counts: DataFrame) -> DataFrame:
    """Sum word counts per token. The ``_CLASS_TOTALS_KEY`` row holds the class totals."""
    word_counts = word_counts.withColumn(
        "stems", apply_arrow_udf(_hash_stems_batch, "array<bigint>", "prefix")
    )
    token = F.explode(
        F.concat(F.array("word", F.lit(_CLASS_TOTALS_KEY)), "stems")
    ).alias("token")
    toxic, clean = (
        F.array(
            [F.sum(F.col(name)[i]).cast("double") for i in range(_FOLDS + 1)]
        ).alias(name)
        for name in ("toxic", "clean")
    )
    token_counts = (
        word_counts.select(token, "toxic", "clean").groupBy("token").agg(toxic, clean)
    )
    return token_counts.where(F.col("toxic")[_FOLDS] > 0)


def _fit_log_odds(
    token_counts: DataFrame, held_out_fold: int, max_tokens: int
) -> ToxicityModel:
    toxic = F.col("toxic")[held_out_fold]
    clean = F.col("clean")[held_out_fold]
    class_totals = (
        token_counts.where(F.col("token") == _CLASS_TOTALS_KEY)
        .select(toxic, clean)
        .first()
    )
    if not class_totals or not all(class_totals):
        return ToxicityModel([], [], -1.0)
    odds = class_totals[0] / class_totals[1]
    base_rate = odds / (1 + odds)
    neutral_rate = _NEUTRAL_ODDS * odds / (1 + _NEUTRAL_ODDS * odds)
    total = toxic + clean
    log_likelihood_ratio = toxic * F.log(
        F.try_divide(toxic, total * neutral_rate)
    ) + F.zeroifnull(clean * F.log(F.try_divide(clean, total * (1 - neutral_rate))))
    smoothed_odds = (toxic + _PRIOR_COUNT * base_rate) / (
        clean + _PRIOR_COUNT * (1 - base_rate)
    )
    lexicon = (
        token_counts.where(
            (toxic > total * neutral_rate)
            & (log_likelihood_ratio >= _SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(log_likelihood_ratio.desc(), "token")
        .limit(max_tokens)
        .select(
            "token", F.log(smoothed_odds / odds).alias("log_odds"), toxic.alias("toxic")
        )
        .toArrow()
        .sort_by("token")
        .to_pydict()
    )
    # Background words are rarer in toxic text by the fraction of it that the lexicon covers.
    coverage = (1 + sum(lexicon["toxic"]) / (1 + len(_STEM_BYTES))) / (
        2 + class_totals[0]
    )
    return ToxicityModel(lexicon["token"], lexicon["log_odds"], math.log1p(-coverage))


def _calibrate_model(model: ToxicityModel, held_out: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law to clean texts, then a logistic curve to all texts."""
    scores = F.col("found.segments.score")
    n_words, n_segments, total_score = (
        held_out.where("NOT toxic")
        .agg(
            F.zeroifnull(F.sum("found.n_words")),
            F.zeroifnull(F.sum(F.size(scores))),
            F.zeroifnull(
                F.sum(F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x))
            ),
        )
        .first()
    )
    # With no data, a pseudocount of one segment gives lambda = 1, its value for true log-odds.
    model = replace(
        model,
        rate=(n_segments + 1) / (n_words + 1),
        decay=(n_segments + 1) / (total_score + 1),
    )
    evidence_bin = F.round(_evidence_score(model._significant(F.col("found"))), 2)
    histogram = np.array(
        held_out.groupBy(evidence_bin, "toxic").count().collect(), float
    )
    bins, is_toxic, counts = histogram[np.lexsort(histogram.T)].T
    features = np.column_stack([np.ones(len(bins)), bins])
    weights = prior = np.array([model.intercept, model.slope])
    # A fixed upper bound on the Hessian prevents overshooting, even on separable classes.
    inv_hessian_bound = np.linalg.inv(features.T * counts @ features / 4 + np.eye(2))
    for _ in range(20_000):
        residuals = counts * (is_toxic - 1 / (1 + np.exp(-features @ weights)))
        weights = weights + inv_hessian_bound @ (
            features.T @ residuals - (weights - prior)
        )
    return replace(
        model, intercept=float(weights[0]), slope=max(float(weights[1]), 0.0)
    )


def _evidence_score(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(passages["surprise"], F.lit(0.0), lambda acc, x: acc + x)
    )


def _hash_tokens(words: Words) -> list[np.ndarray]:
    """Return the full-word hashes, followed by the stem hashes for each stem length."""
    return [
        words.hashes().view(np.int64),
        *_hash_stems(words.prefixes(max(_STEM_BYTES))),
    ]


def _hash_stems(prefixes: np.ndarray) -> list[np.ndarray]:
    return [mix64((prefixes & 256**n - 1) << 8 | n).view(np.int64) for n in _STEM_BYTES]


def _hash_stems_batch(prefixes: pa.Array) -> pa.Array:
    return matrix_to_list_array(
        np.column_stack(_hash_stems(prefixes.to_numpy().view(np.uint64)))
    )


def _assign_folds(words: Words) -> np.ndarray:
    """Assign each word a fold by its text's MinHash, to keep near-duplicates in the same fold."""
    offsets, shingles = words.shingles(5)
    min_hashes = np.zeros(len(words.counts), np.uint64)
    min_hashes[words.counts > 0] = np.minimum.reduceat(
        shingles, offsets[:-1][words.counts > 0]
    )
    return np.repeat((min_hashes % _FOLDS).view(np.int64), words.counts)


def _fold_label_bit(fold, toxic):
    """Return the bit flag for a (fold, label) pair."""
    return 1 << (fold + _FOLDS * toxic)


def _collect_word_occurrences(
    number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch["text"], ALPHANUMERIC)
        hashes = words.hashes()
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), words.counts)
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        has_words = words.counts > 0
        prev_hashes[words.offsets[:-1][has_words]] = next_hashes[
            words.offsets[1:][has_words] - 1
        ] = 0
        yield pa.record_batch(
            {
                "word": hashes.view(np.int64),
                "prefix": words.prefixes(max(_STEM_BYTES)).view(np.int64),
                "context": (3 * prev_hashes + next_hashes).view(np.int64),
                "seen_in": _fold_label_bit(_assign_folds(words), toxic).astype(np.int8),
            }
        ).filter(pa.array(hashes % _SLICES == number))


def _score_words(
    tokens: list[np.ndarray], lexicon_tokens: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the maximum log-odds among each word's tokens, or 0 if none is in the lexicon."""
    scores = np.zeros(len(tokens[0]))
    low_bits_filter = np.zeros(2**16, bool)
    low_bits_filter[lexicon_tokens.astype(np.uint16)] = True
    for hashes in tokens:
        candidates = np.flatnonzero(low_bits_filter[hashes.astype(np.uint16)])
        indices = np.minimum(
            lexicon_tokens.searchsorted(hashes[candidates]), len(lexicon_tokens) - 1
        )
        candidate_scores = np.where(
            lexicon_tokens[indices] == hashes[candidates], log_odds[indices], 0
        )
        scores[candidates] = np.maximum(scores[candidates], candidate_scores)
    return scores


def _find_segments_batch(lexicons: Broadcast, texts: pa.Array) -> pa.Array:
    """Find each text's maximal segments, using its fold's lexicon if several are given."""
    words = Words(texts, ALPHANUMERIC)
    tokens, word_segments = _hash_tokens(words), []
    folds = _assign_folds(words) if len(lexicons.value) > 1 else 0
    for fold, (lexicon_tokens, log_odds, background) in enumerate(lexicons.value):
        scores = _score_words(tokens, lexicon_tokens, log_odds)
        positions = np.flatnonzero((scores > 0) & (folds == fold))
        for text_positions in np.split(
            positions, np.flatnonzero(np.diff(words.text_of(positions))) + 1
        ):
            word_segments += find_maximal_segments(
                text_positions.tolist(), scores[text_positions].tolist(), background
            )
    segment_table = np.array(sorted(word_segments)).reshape(-1, 3)
    start_indices, stop_indices = segment_table[:, :2].astype(np.int64).T
    # Convert byte offsets to code point offsets by subtracting UTF-8 continuation bytes.
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    text_start, start, stop = (
        (byte_offsets - continuation_offsets.searchsorted(byte_offsets)).astype(
            np.int32
        )
        for byte_offsets in (
            words.text_starts[words.text_of(start_indices)],
            words.starts[start_indices],
            words.stops[stop_indices - 1],
        )
    )
    segments = records(
        start=start - text_start,
        stop=stop - text_start,
        score=segment_table[:, 2].round(6),
    )
    segments_by_text = to_list_array(
        start_indices.searchsorted(words.offsets), segments
    )
    return records(n_words=words.counts, segments=segments_by_text)
