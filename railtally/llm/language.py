"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows. Inference needs no shuffle and runs
on windows that cover every byte of every text.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from railtally.llm.batches import sizes_to_offsets, flatten_binary_array
from railtally.llm.byte_network import (
    PADDING_BYTE,
    FILTER_WIDTHS,
    WINDOW,
    ByteNetwork,
    softmax,
    train,
)
from railtally.llm.expressions import let, or_empty, unique_column_name, to_utf8_bytes

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MOST_LANGUAGES = 1000
# Windows overlap so that the widest filter is applied exactly once at every byte offset.
_STRIDE = WINDOW - max(FILTER_WIDTHS) + 1


class LanguageModel(NamedTuple):
    """Language labels and their classifier. ``network`` is None if there was no training data."""

    languages: list[str]
    network: ByteNetwork | None


def fit(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_windows: int = 40_000,
    steps_per_language: int = 100,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most ``max_windows`` windows, roughly balanced across languages.

    Windows are sampled uniformly within each language. Rows with no language or no letters are
    ignored, and duplicate texts count once. The sample depends only on the texts, so the model is
    reproducible regardless of partitioning.
    """
    rows = labelled_df.select(
        col(text).alias("text"), col(language).alias("language")
    ).where(col("language").isNotNull())
    counts_df = rows.groupBy("language").agg(F.sum(size(_window_starts())))
    window_counts = dict(counts_df.limit(_MOST_LANGUAGES + 1).collect())
    if len(window_counts) > _MOST_LANGUAGES:
        raise ValueError(f"{language} has more than {_MOST_LANGUAGES} different values")
    sample = (
        _sample_windows(rows, window_counts, max_windows, seed).collect()
        if window_counts
        else []
    )
    if not sample:
        return LanguageModel([], None)
    languages = sorted({row.language for row in sample})
    labels = np.array([languages.index(row.language) for row in sample])
    content = b"".join(
        row.window.ljust(WINDOW, bytes([PADDING_BYTE])) for row in sample
    )
    windows = np.frombuffer(content, np.uint8).reshape(-1, WINDOW)
    steps = steps_per_language * len(languages)
    return LanguageModel(languages, train(windows, labels, steps, seed))


def _window_starts() -> Column:
    max_start = greatest(octet_length("text") - WINDOW // 2, lit(1))
    return sequence(lit(1), max_start, lit(_STRIDE))


def _sample_windows(
    rows: DataFrame, window_counts: dict[str, int], max_windows: int, seed: int
) -> DataFrame:
    """Sample windows stratified by language, given the number of windows in each language."""
    fractions = [
        max_windows / len(window_counts) / count for count in window_counts.values()
    ]
    fraction = map_from_arrays(lit(list(window_counts)), lit(fractions))[
        col("language")
    ]
    doc_struct = struct(
        col("text").cast("binary").alias("bytes"),
        xxhash64(lit(seed), "text").alias("hash"),
        fraction.alias("chance"),
    )

    def extract_sampled_windows(doc: Column) -> Column:
        def is_sampled(start: Column) -> Column:
            return F.abs(xxhash64(doc["hash"], start) / sys.maxsize) <= doc["chance"]

        starts = F.filter(_window_starts(), is_sampled)
        return transform(starts, lambda start: substring(doc["bytes"], start, WINDOW))

    return (
        rows.where(col("text").rlike(_LETTER))
        .select(
            "language",
            explode_outer(let(doc_struct, extract_sampled_windows)).alias("window"),
        )
        .dropna(subset="window")
        .distinct()
        .orderBy(xxhash64("window"), "language")
        .limit(max_windows)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names.

    Logits are averaged over a text's windows, weighted by byte count; ties go to the language that
    sorts first. Texts that are null or contain no letters get ``und`` with score 0, as do all texts
    if the model is untrained. Duplicate rows and other columns are preserved, and empty input gives
    empty output.
    """
    temp_col = unique_column_name(docs, "prediction")
    predicted_df = docs.withColumn(temp_col, _predict_language(model, text))
    output_cols = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    return predicted_df.withColumns(output_cols).drop(temp_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    languages: list[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. An untrained
    model cannot classify texts, so it only drops those that contain no letters.
    """
    if model.network is None:
        return docs.where(or_empty(text).rlike(_LETTER))
    prediction = _predict_language(model, text)
    allowed_languages = model.languages if languages is None else languages
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel, text: str) -> Column:
    if model.network is None:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = softmax(_mean_logits(model.network, *flatten_binary_array(texts)))
        has_letter = pc.match_substring_regex(texts.cast(pa.string()), _LETTER)
        labels = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letter, labels, UNDETERMINED),
                pc.if_else(has_letter, probs.max(1), 0.0),
            ],
            ["lang_pred", "score"],
        )

    return predict(to_utf8_bytes(text))


def _mean_logits(
    network: ByteNetwork, content: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    window_counts = np.maximum(1, -(-np.diff(offsets) // _STRIDE))
    window_offsets = sizes_to_offsets(window_counts)[:-1]
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = (
        offsets[text_idx]
        + (np.arange(len(text_idx)) - window_offsets[text_idx]) * _STRIDE
    )
    remaining_bytes = offsets[text_idx + 1] - starts
    windows = sliding_window_view(np.pad(content, (0, WINDOW)), WINDOW)[starts]
    windows[np.arange(WINDOW) >= remaining_bytes[:, None]] = PADDING_BYTE
    weights = np.clip(remaining_bytes, 1, _STRIDE)[:, None]
    weighted_logits = network.logits(windows) * weights
    return np.add.reduceat(weighted_logits, window_offsets) / np.add.reduceat(
        weights, window_offsets
    )
