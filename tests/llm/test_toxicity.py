"""Tests for toxicity scoring. The texts and the toxic phrase they contain are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest

from railtally.llm import jobs, toxicity
from railtally.llm.kneser_ney import NgramCounts, fit_bigram_models
from tests.compare import assert_rows
from tests.llm import corpora

LABEL_SCHEMA = "doc_id long, toxic int"


def test_class_models_are_normalized_and_pool_rare_ngrams():
    pair_counts = np.random.default_rng(1).integers(90, 110, (6, 6, 2))
    pair_counts[5], pair_counts[:, 5] = 0, 0
    pair_counts[2, 3], pair_counts[0, 5] = (0, 400), (0, 1)
    pair_counts += pair_counts.transpose(1, 0, 2)
    unigrams = pair_counts.sum(axis=0)
    bigrams = pair_counts.reshape(36, 2)
    models = fit_bigram_models(
        NgramCounts(unigrams, unigrams),
        np.arange(36),
        NgramCounts(bigrams, bigrams),
        0.75,
    )

    probs = (models.backoff[:, None] * models.word_chance).reshape(36, 2)
    probs[models.bigrams] = models.bigram_chance
    probs = probs.reshape(6, 6, 2)
    assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)
    word_ids = np.array([0, 2, 3, 0, 5])
    transition_probs = probs[word_ids[:-1], word_ids[1:]]
    log_ratios = models.log_ratios(word_ids)
    assert log_ratios == pytest.approx(
        np.log(transition_probs[:, 1] / transition_probs[:, 0])
    )
    assert log_ratios[1] > 0.5 and abs(log_ratios[3]) < 0.1


def test_models_match_reference_formulas():
    rng = random.Random(5)
    texts = [[rng.choices(range(1, 12), k=12) for _ in range(150)] for _ in range(2)]
    texts = [
        [[0, *t, *[3, 12, 4] * label, 0] for t in docs]
        for label, docs in enumerate(texts)
    ]
    words = range(13)
    bigrams = [(a, b) for a in range(13) for b in range(13)]
    occurrences = {w: [[t[1:].count(w) for t in docs] for docs in texts] for w in words}
    occurrences |= {
        p: [[list(zip(t, t[1:])).count(p) for t in docs] for docs in texts]
        for p in bigrams
    }
    term_freq = {key: list(map(sum, by_class)) for key, by_class in occurrences.items()}
    doc_freq = {
        key: [sum(map(bool, counts)) for counts in by_class]
        for key, by_class in occurrences.items()
    }
    class_totals = [1 + sum(doc_freq[w][c] for w in words) for c in (0, 1)]

    def class_specific_prob(key) -> float:
        (a, b), toxic_fraction = doc_freq[key], class_totals[1] / sum(class_totals)
        specific = 1e-3 / math.comb(a + b, a) / (a + b + 1)
        pooled = (1 - toxic_fraction) ** a * toxic_fraction**b
        return specific / (specific + pooled)

    discounted = {
        p: [max(n - 0.75, 0) * (class_specific_prob(p) > 0.5) for n in term_freq[p]]
        for p in bigrams
    }
    residual = [
        [term_freq[w][c] - sum(discounted[h, w][c] for h in words) for w in words]
        for c in (0, 1)
    ]
    class_counts = [
        [class_specific_prob(w) * max(residual[c][w] - 0.75, 0) for w in words]
        for c in (0, 1)
    ]
    pooled_counts = [
        0.75 + sum(residual[c][w] - class_counts[c][w] for c in (0, 1)) for w in words
    ]

    def bigram_prob(h: int, w: int, c: int) -> float:
        pooled_mass = (
            (sum(residual[c]) - sum(class_counts[c]))
            * pooled_counts[w]
            / sum(pooled_counts)
        )
        unigram_prob = (class_counts[c][w] + pooled_mass) / sum(residual[c])
        backoff_mass = (
            term_freq[h][c] - sum(discounted[h, other][c] for other in words)
        ) * unigram_prob
        return (
            (discounted[h, w][c] + backoff_mass) / term_freq[h][c]
            if term_freq[h][c]
            else unigram_prob
        )

    def build_counts(keys) -> NgramCounts:
        return NgramCounts(
            *(np.array([table[key] for key in keys]) for table in (term_freq, doc_freq))
        )

    models = fit_bigram_models(
        build_counts(words), np.arange(169), build_counts(bigrams), 0.75
    )
    text = texts[1][0]
    expected = [
        math.log(bigram_prob(*pair, 1) / bigram_prob(*pair, 0))
        for pair in zip(text, text[1:])
    ]
    assert len(models.bigrams) and models.log_ratios(np.array(text)) == pytest.approx(
        expected
    )


def test_retains_rare_discriminative_word_in_large_vocabulary(spark):
    filler = [f"w{n} w{n} w{n} w{n} w{n} w{n} w{n}" for n in range(210_000)]
    texts = [" ".join(filler[n::100]) + " blighter" * (n < 6) for n in range(100)]
    docs_df = corpora.create_df(spark, "doc_id long, text string", enumerate(texts))
    model = toxicity.fit(
        docs_df,
        corpora.create_df(spark, LABEL_SCHEMA, [(n, int(n < 6)) for n in range(100)]),
    )
    word_id = 2 + model.vocabulary.to_pylist().index(b"blighter")
    assert (
        len(model.vocabulary) == 210_001
        and model.models.log_ratios(np.array([0, word_id])) > 1
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, test_data, tmp_path
):
    texts = corpora.read(test_data / "sf0.1", "documents", "text")
    true_labels = corpora.read(test_data / "sf0.1", "labels", "toxic")
    held_out_ids = {
        key for key in true_labels if zlib.crc32(str(key).encode()) % 3 == 1
    }
    labels = [
        (key, None, 1 - toxic if key in held_out_ids else toxic)
        for key, toxic in true_labels.items()
    ]
    input_dir = corpora.write(
        tmp_path, documents=[(k, texts[k]) for k in true_labels], labels=labels
    )
    rows = jobs.document_toxicity(spark, input_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    flagged = {row.doc_id for row in rows if row.held_out and row.predicted}
    toxic = {key for key in held_out_ids if true_labels[key]}
    assert len(flagged & toxic) >= max(0.95 * len(flagged), 0.8 * len(toxic))


def test_handles_word_order_edge_cases_and_heavy_duplication(spark):
    rng = random.Random(2)

    def make_text(phrase: str) -> str:
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        return " ".join([*words[:15], phrase, *words[15:]])

    examples = [(make_text("get lost"), 1) for _ in range(80)]
    examples += [(make_text("lost or get"), 0) for _ in range(300)]
    duplicate_text = make_text("get lost") + " harmless" * 9
    examples += [(duplicate_text, 1)] * 400 + [
        (text, 0) for text in corpora.EDGE_CASE_TEXTS
    ]
    rows = [(key, content, 7) for key, (content, _) in enumerate(examples)]
    labels = [(key, toxic) for key, (_, toxic) in enumerate(examples)] * 2 + [
        (None, 1),
        (5, None),
    ]
    schema = "doc_id long, text string, toxic int, score string"
    model = toxicity.fit(
        corpora.create_df(spark, schema, rows),
        corpora.create_df(spark, LABEL_SCHEMA, labels),
    )

    toxic_rows = [(1, make_text("GET, lost!"), 7)] * 2
    clean_rows = [
        make_text("lost or get"),
        make_text("harmless " * 9),
        *corpora.EDGE_CASE_TEXTS,
    ]
    clean_rows = [(None, content, 7) for content in clean_rows]
    docs_df = corpora.create_df(spark, schema, toxic_rows + clean_rows)
    scored_df = (
        toxicity.score(docs_df, model).where("score BETWEEN 0 AND 1").drop("score")
    )
    assert_rows(
        scored_df, [(*row, int(row in toxic_rows)) for row in toxic_rows + clean_rows]
    )
    assert_rows(toxicity.drop_toxic(docs_df, model).drop("score"), clean_rows)


def test_single_class_training_data_produces_zero_scores(spark):
    docs_df = corpora.create_df(
        spark, "doc_id long, text string", [(1, "a a a b"), (2, None)]
    )
    model = toxicity.fit(
        docs_df, corpora.create_df(spark, LABEL_SCHEMA, [(1, 1), (2, 1)])
    )
    assert_rows(
        toxicity.score(docs_df, model).select("score", "predicted"), [(0.0, 0)] * 2
    )
