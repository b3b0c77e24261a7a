"""Score toxicity by the length-normalised likelihood ratio of toxic and non-toxic language models.

Spark counts unigrams and bigrams over a bounded sample of labelled texts per class. The two
Kneser-Ney models built from those counts are broadcast, so full texts are scored without a shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from railtally.llm.batches import (
    matrix_to_lists,
    sizes_to_offsets,
    apply_in_slices,
    slices_of,
)
from railtally.llm.expressions import to_utf8_bytes
from railtally.llm.kneser_ney import (
    BigramModels,
    NgramCounts,
    encode_bigrams,
    fit_bigram_models,
    is_telling,
    sigmoid,
)
from railtally.llm.word_splitting import extract_lowercase_words
from railtally.sources.scratch import materialize

# Reserved ids for text boundaries and out-of-vocabulary words. Vocabulary ids start at 2.
_EDGE, _RARE = 0, 1
_NUM_FOLDS = 4
# Each training text belongs to one stratum (the ``cell`` column): 2 * fold + label.
_NUM_STRATA = 2 * _NUM_FOLDS
_COUNT_SHAPE = (len(NgramCounts._fields), _NUM_FOLDS, 2)
# Fit one model per held-out fold for calibration, then a final model (None) on all texts.
_HELD_OUT_FOLDS = [*range(_NUM_FOLDS), None]
_DISCOUNT = 0.75
# Added to each text's length so that a single word cannot give a short text an extreme score.
_LENGTH_PRIOR = 20
_SHINGLE_WORDS = 5
_NUM_MINHASHES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """The two language models and the linear calibration that maps their margin to log odds."""

    vocabulary: pa.Array
    models: BigramModels
    slope: float
    intercept: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_per_class: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_per_class`` keys from each label class (0 and 1).

    This is the only size limit: texts are not truncated, and the models keep every informative
    bigram and every word that occurs more than twice. Scores are calibrated on out-of-fold margins.
    Null keys and other label values are ignored, keys with conflicting labels are treated as toxic,
    and exact and near-duplicate texts are deduplicated. If either class has no examples, every text
    scores 0.
    """
    examples_df, class_weights = _sample_training_examples(
        docs, labels, key, text, label, max_per_class
    )
    vocabulary = _build_vocabulary(examples_df)
    vocabulary_size = len(vocabulary) + 2
    unigram_counts = np.zeros((vocabulary_size, *_COUNT_SHAPE), np.int64)
    for batch in (
        _count_ngrams(examples_df, vocabulary, lambda word_ids: word_ids[1:])
        .toArrow()
        .to_batches()
    ):
        unigram_counts[batch["code"].to_numpy()] = _to_count_array(batch["counts"])
    bigrams_df = _count_ngrams(
        examples_df,
        vocabulary,
        lambda word_ids: encode_bigrams(word_ids, vocabulary_size),
    )
    informative_bigrams = (
        _filter_informative_bigrams(bigrams_df, unigram_counts)
        .toArrow()
        .sort_by("code")
    )
    codes = informative_bigrams["code"].to_numpy()
    bigram_counts = _to_count_array(informative_bigrams["counts"].combine_chunks())

    *fold_models, final_models = (
        fit_bigram_models(
            _sum_training_folds(unigram_counts, fold),
            codes,
            _sum_training_folds(bigram_counts, fold),
            _DISCOUNT,
        )
        for fold in _HELD_OUT_FOLDS
    )
    margins, is_toxic = _held_out_margins(examples_df, vocabulary, fold_models)
    return ToxicityModel(
        vocabulary, final_models, *_calibrate(margins, is_toxic, class_weights)
    )


def score(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and a 0/1 ``predicted`` label.

    Null or empty text is scored as having no words. Existing columns with these names are
    overwritten. Duplicate rows and other columns are preserved, and empty input produces empty output.
    """
    scored_df = docs.withColumn(
        "score", _predict_probability(docs.sparkSession, model, text)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Filter out rows that :func:`score` predicts to be toxic, leaving the rest unchanged."""
    return docs.where(_predict_probability(docs.sparkSession, model, text) < threshold)


def _predict_probability(
    spark: SparkSession, model: ToxicityModel, text: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        (model.vocabulary, tuple(model.models))
    )
    slope, intercept = model.slope, model.intercept

    def predict(texts: pa.Array) -> pa.Array:
        vocabulary, tables = broadcast_model.value
        margins = _compute_margins(
            BigramModels(*tables), *_encode_words(texts, vocabulary)
        )
        return pa.array(sigmoid(slope * margins + intercept))

    return _sliced_udf(predict, "double")(to_utf8_bytes(text))


def _sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    @arrow_udf(return_type)
    def apply_func(texts: pa.Array) -> pa.Array:
        return apply_in_slices(func, texts)

    return apply_func


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids with boundary markers around each text, and the text index of all but the first id."""
    words, lengths = extract_lowercase_words(texts)
    word_ids = pc.add(pc.index_in(words, vocabulary), 2).fill_null(_RARE).to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), lengths + 1)
    return np.insert(word_ids, sizes_to_offsets(lengths), _EDGE), text_indices


def _compute_margins(
    models: BigramModels, word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    return np.bincount(text_indices, models.log_ratios(word_ids)) / (
        np.bincount(text_indices) + _LENGTH_PRIOR
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_per_class: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the training texts with their stratum (``cell``), and each class's downsampling factor."""
    valid_labels_df = materialize(
        labels.select(col(key).alias("key"), col(label).cast("int").alias("toxic"))
        .where(col("key").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_filters = [col("toxic") == 0, col("toxic") == 1]
    class_counts = np.array(valid_labels_df.agg(*map(count_if, class_filters)).first())
    non_toxic_df, toxic_df = (
        valid_labels_df.where(c).orderBy(xxhash64("key")).limit(max_per_class)
        for c in class_filters
    )
    sampled_df = materialize(
        docs.select(col(key).alias("key"), to_utf8_bytes(text).alias("text"))
        .join(broadcast(non_toxic_df.union(toxic_df)), "key")
        .select("text", "toxic", xxhash64("text").alias("hash"))
        .withColumn("row", monotonically_increasing_id())
    )
    # Deduplicate within each class: keep a text only if it ranks first in all of its MinHash buckets.
    minhash_udf = _sliced_udf(_compute_minhashes, "array<long>")
    deduplicated_df = (
        sampled_df.select("toxic", "hash", "row", posexplode_outer(minhash_udf("text")))
        .groupBy("toxic", "pos", "col")
        .agg(min_by("row", struct("hash", "row")).alias("row"))
        .groupBy("row")
        .count()
        .where(col("count") == _NUM_MINHASHES)
    )
    stratum = (2 * pmod("hash", lit(_NUM_FOLDS)) + col("toxic")).alias("cell")
    row_ids_df = broadcast(
        materialize(
            deduplicated_df.select("row").orderBy("row").limit(2 * max_per_class)
        )
    )
    return sampled_df.join(row_ids_df, "row").select("text", stratum), np.maximum(
        class_counts / max_per_class, 1
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    words, lengths = extract_lowercase_words(texts)
    dict_encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh64_intdigest, dict_encoded.dictionary.to_pylist()), np.uint64
    )
    pad_positions = np.repeat(sizes_to_offsets(lengths)[1:], _SHINGLE_WORDS)
    padded_hashes = np.insert(
        word_hashes[dict_encoded.indices.to_numpy()], pad_positions, 0
    )
    shingle_counts = np.maximum(lengths - _SHINGLE_WORDS + 1, 1)
    shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
    starts = np.repeat(
        sizes_to_offsets(lengths + _SHINGLE_WORDS)[:-1] - shingle_offsets,
        shingle_counts,
    )
    starts += np.arange(len(starts))
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(_SHINGLE_WORDS):
        shingle_hashes = (
            shingle_hashes * _HASH_MULTIPLIER + padded_hashes[starts + offset]
        )
    minhashes = []
    for _ in range(_NUM_MINHASHES):
        shingle_hashes *= _HASH_MULTIPLIER
        minhashes.append(np.minimum.reduceat(shingle_hashes, shingle_offsets))
    return matrix_to_lists(np.stack(minhashes, axis=1).view(np.int64))


def _build_vocabulary(examples_df: DataFrame) -> pa.Array:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices_of, batches)):
            counts = extract_lowercase_words(batch["text"])[0].value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    partial_counts_df = examples_df.mapInArrow(
        count_partition, "word binary, count long"
    )
    word_counts_df = (
        partial_counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(col("count") > 2)
    )
    sorted_counts = word_counts_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return sorted_counts["word"].combine_chunks()


def _count_ngrams(
    examples_df: DataFrame,
    vocabulary: pa.Array,
    encode_ngrams: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each n-gram's ``code``, document frequency (``texts``) and ``counts`` by type and stratum."""
    count_cols = list(NgramCounts._fields)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices_of, batches)):
            word_ids, text_indices = _encode_words(batch["text"], vocabulary)
            ngram_text_keys, term_freqs = np.unique(
                encode_ngrams(word_ids) * len(batch) + text_indices, return_counts=True
            )
            strata = batch["cell"].to_numpy()[ngram_text_keys % len(batch)]
            group_keys, group_indices = np.unique(
                ngram_text_keys // len(batch) * _NUM_STRATA + strata,
                return_inverse=True,
            )
            totals = [
                np.bincount(group_indices, term_freqs).astype(np.int64),
                np.bincount(group_indices),
            ]
            yield pa.record_batch(
                [*np.divmod(group_keys, _NUM_STRATA), *totals],
                ["code", "cell", *count_cols],
            )

    stratum_sums = [
        F.sum(when(col("cell") == stratum, col(count_col)).otherwise(0))
        for count_col in count_cols
        for stratum in range(_NUM_STRATA)
    ]
    return (
        examples_df.mapInArrow(
            count_partition, "code long, cell long, occurrences long, texts long"
        )
        .repartition("code")
        .groupBy("code")
        .agg(F.sum("texts").alias("texts"), array(*stratum_sums).alias("counts"))
    )


def _to_count_array(count_lists: pa.Array) -> np.ndarray:
    return count_lists.flatten().to_numpy().reshape(-1, *_COUNT_SHAPE)


def _sum_training_folds(counts: np.ndarray, held_out_fold: int | None) -> NgramCounts:
    return NgramCounts(
        *np.einsum("ekfc,f->kec", counts, np.arange(_NUM_FOLDS) != held_out_fold)
    )


def _filter_informative_bigrams(
    bigrams_df: DataFrame, unigram_counts: np.ndarray
) -> DataFrame:
    """Keep only bigrams used by at least one model, to avoid collecting the rest to the driver."""
    class_totals = [
        _sum_training_folds(unigram_counts.sum(axis=0)[None], fold).texts[0]
        for fold in _HELD_OUT_FOLDS
    ]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freqs = (
                _sum_training_folds(_to_count_array(batch["counts"]), fold).texts
                for fold in _HELD_OUT_FOLDS
            )
            yield batch.filter(
                np.any(list(map(is_telling, doc_freqs, class_totals)), axis=0)
            )

    return bigrams_df.where(col("texts") > 2).mapInArrow(prune, bigrams_df.schema)


def _held_out_margins(
    examples_df: DataFrame, vocabulary: pa.Array, fold_models: list[BigramModels]
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_models = examples_df.sparkSession.sparkContext.broadcast(
        (vocabulary, list(map(tuple, fold_models)))
    )

    def score_out_of_fold(batch: pa.RecordBatch) -> pa.Array:
        encoded = _encode_words(batch["text"], broadcast_models.value[0])
        margins = [
            _compute_margins(BigramModels(*tables), *encoded)
            for tables in broadcast_models.value[1]
        ]
        return pa.array(np.choose(batch["cell"].to_numpy() // 2, margins))

    @arrow_udf("double")
    def margin_udf(texts: pa.Array, strata: pa.Array) -> pa.Array:
        return apply_in_slices(
            score_out_of_fold, pa.record_batch([texts, strata], ["text", "cell"])
        )

    table = examples_df.select(
        margin_udf("text", "cell").alias("margin"), "cell"
    ).toArrow()
    table = table.sort_by([("margin", "ascending"), ("cell", "ascending")])
    return table["margin"].to_numpy(), table["cell"].to_numpy() % 2


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, class_weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, then correct the intercept for per-class downsampling."""
    class_counts = np.bincount(is_toxic, minlength=2)
    if not class_counts.all():
        return 0.0, -np.inf
    targets = np.where(
        is_toxic, 1 - 1 / (class_counts[1] + 2), 1 / (class_counts[0] + 2)
    )
    scale = max(margins.std(), 1e-6)
    features = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    coefs = np.zeros(2)
    for _ in range(200):
        probs = sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0] / scale), float(
        coefs[1] + np.log(class_weights[1] / class_weights[0])
    )
