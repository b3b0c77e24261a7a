"""Test language identification. The edge-case texts are synthetic."""

import zlib

import numpy as np
import pytest

from railtally.llm import jobs, language
from railtally.llm.byte_network import WINDOW, ByteNetwork, softmax, train
from railtally.llm.tables import read_table
from tests.compare import assert_rows
from tests.llm import corpora


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> language.LanguageModel:
    return language.fit(read_table(spark, sample_dir, "documents"))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(250, size=(6, WINDOW), dtype=np.uint8)
    labels = np.arange(6) % 3
    network = ByteNetwork(
        *(param.astype(float) for param in train(windows, labels, 2, seed=0))
    )

    def loss(candidate: ByteNetwork) -> float:
        return -np.log(softmax(candidate.logits(windows))[range(6), labels]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert loss(plus) - loss(minus) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        )


def test_held_out_accuracy_without_label_leakage(spark, test_data, tmp_path):
    texts, langs = (
        corpora.read(test_data / "sf0.01", "documents", c) for c in ("text", "lang")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    docs = [
        (doc_id, text, "leak" if doc_id in held_out_ids else langs[doc_id])
        for doc_id, text in texts.items()
    ]
    rows = jobs.document_languages(
        spark, corpora.write(tmp_path, documents=docs)
    ).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in rows)
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )


def test_predictions_match_naive_convolution(spark, model):
    network = model.network
    text = "Où? Der the y. " * 12
    content, weighted_logits = text.encode(), 0
    for start in range(0, len(content), WINDOW - 3):
        window = content[start : start + WINDOW].ljust(WINDOW, b"\xff")
        patches = [
            network.embedding[list(window[i : i + 4])].ravel()
            for i in range(WINDOW - 3)
        ]
        pooled = [
            max(patch @ weights for patch in patches) for weights in network.filters.T
        ]
        logits = (
            np.maximum(pooled + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        weighted_logits += logits * len(content[start : start + WINDOW - 3])
    exp_logits = np.exp(weighted_logits / len(content))
    prediction = language.identify_language(
        corpora.create_df(spark, "text string", [(text,)]), model
    ).first()
    assert prediction.lang_pred == model.languages[exp_logits.argmax()]
    assert prediction.score == pytest.approx(
        exp_logits.max() / exp_logits.sum(), rel=1e-4
    )


def test_fit_uses_all_windows_of_long_text_up_to_limit(spark, monkeypatch):
    window_counts = []
    monkeypatch.setattr(
        language, "train", lambda windows, *_: window_counts.append(len(windows))
    )
    text = "".join(f"word {n:05d} " for n in range(12_500))
    docs_df = corpora.create_df(spark, "text string, lang string", [(text, "en")])
    for max_windows in (5000, 300):
        language.fit(docs_df, max_windows=max_windows)
    assert (
        window_counts[0] == len(text) // (WINDOW - 3) and 250 < window_counts[1] <= 300
    )


def test_prediction_uses_full_text(spark, sample_dir, model):
    texts, langs = (corpora.read(sample_dir, "documents", c) for c in ("text", "lang"))
    german, french = (
        " ".join(texts[k] for k in texts if langs[k] == lang) for lang in ("de", "fr")
    )
    docs_df = corpora.create_df(
        spark, "text string", [(german + french * 4,), (french + german * 4,)]
    )
    assert [
        row.lang_pred for row in language.identify_language(docs_df, model).collect()
    ] == ["fr", "de"]
    assert language.filter_by_language(docs_df, model, languages=["de"]).count() == 1


def test_handles_edge_case_texts_and_untrained_model(spark, model):
    schema = "text string, prediction int, score string"
    docs_df = corpora.create_df(
        spark, schema, [(text, 7) for text in corpora.EDGE_CASE_TEXTS * 2]
    )
    rows = language.identify_language(docs_df, model).collect()
    assert len(rows) == 2 * len(corpora.EDGE_CASE_TEXTS)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letters else ["und"])
        assert row.prediction == 7 and (row.score > 0) == has_letters

    untrained_model = language.fit(docs_df, language="score")
    assert_rows(
        language.identify_language(docs_df, untrained_model)
        .select("lang_pred")
        .distinct(),
        [("und",)],
    )
    assert language.filter_by_language(docs_df, untrained_model).count() == 10
