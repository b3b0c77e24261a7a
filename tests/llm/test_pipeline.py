"""End-to-end pipeline tests and empty-input tests for every job. Edge-case texts are synthetic."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from railtally.llm import jobs, stages
from railtally.session import run_concurrently
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.stopping import run_with_restarts

CONFLICTING_COLUMNS = ["score", "copies", "target", "identity", "row", "ids"]


def test_each_stage_consumes_previous_stage_output(spark, test_data, tmp_path, out):
    sample_path = test_data / "sf0.01"
    docs = pq.read_table(sample_path / "documents.parquet")
    edge_cases = [
        {"doc_id": -n, "text": text}
        for n, text in enumerate(corpora.EDGE_CASE_TEXTS, 1)
    ]
    docs = pa.concat_tables(
        [docs, docs[:20], pa.Table.from_pylist(edge_cases, docs.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("own", len(docs)))
    (input_dir := tmp_path / "in").mkdir()
    pq.write_table(docs, input_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(sample_path / "labels.parquet"), input_dir / "labels.parquet"
    )

    tokens_df = run_with_restarts(
        lambda: corpus_pipeline.run(spark, str(input_dir), out), tables=3
    )
    docs_by_id = {row["doc_id"]: row for row in docs.to_pylist()}
    ids_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        rows = pq.read_table(f"{out}/{name}.parquet").to_pylist()
        assert all(
            list(row.items()) == list(docs_by_id[row["doc_id"]].items()) for row in rows
        )
        ids_by_stage.append([row["doc_id"] for row in rows])
    non_toxic_ids, known_lang_ids, deduped_ids, mixed_ids = ids_by_stage

    labels = corpora.read(sample_path, "labels", "toxic")
    removed_by_label = Counter(
        labels.get(key) for key in docs_by_id.keys() - set(non_toxic_ids)
    )
    assert (
        removed_by_label[1] >= 0.6 * sum(labels.values()) and removed_by_label[0] <= 2
    )
    assert -1 in non_toxic_ids and not {-1, -2, -3, -5} & set(known_lang_ids)
    assert set(known_lang_ids) <= set(non_toxic_ids) and len(
        known_lang_ids
    ) >= 0.98 * len(non_toxic_ids)
    groups = reference_groups(
        {key: reference_fingerprint(docs_by_id[key]["text"]) for key in known_lang_ids}
    )
    assert sorted(deduped_ids) == sorted(set(groups.values()))
    assert (
        set(mixed_ids) < set(deduped_ids) and 2 <= max(Counter(mixed_ids).values()) <= 3
    )
    encode = build_tiktoken_encoding(jobs.load_ranks()).encode_ordinary
    assert_rows(
        tokens_df.select("doc_id", "ids"),
        [(k, encode(docs_by_id[k]["text"])) for k in mixed_ids],
    )


def test_downstream_stages_handle_null_empty_and_long_texts(spark):
    texts = dict(enumerate(corpora.EDGE_CASE_TEXTS))
    docs_df = corpora.create_df(spark, corpora.SCHEMAS["documents"], texts.items())
    non_blank_ids = [(key,) for key, text in texts.items() if (text or "").strip()]
    assert_rows(
        stages.drop_near_duplicates(spark, docs_df, "").select("doc_id"),
        [(0,), *non_blank_ids],
    )
    assert_rows(stages.mix_sources(spark, docs_df, "").select("doc_id"), non_blank_ids)
    assert_rows(
        stages.tokenize(spark, docs_df.where("doc_id < 2"), "").select("ids"),
        [([],)] * 2,
    )


def test_archive_job_rejects_existing_output_from_different_input(spark, tmp_path, out):
    first_dir, second_dir = (
        corpora.write(tmp_path / str(n), pages=[(n, None, "page")]) for n in (1, 2)
    )
    jobs.archive_round_trip(spark, first_dir, out)
    with pytest.raises(FileExistsError, match="another run"):
        jobs.archive_round_trip(spark, second_dir, out)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    input_dir = corpora.write(tmp_path)
    all_jobs = [
        corpus_pipeline.run,
        jobs.bpe_round_trip,
        jobs.source_mix,
        jobs.archive_round_trip,
        jobs.quotation_threads,
        jobs.nearest_embeddings,
        jobs.url_verdicts,
        jobs.document_languages,
        jobs.embedding_duplicates,
        jobs.simhash_duplicates,
        jobs.document_toxicity,
        jobs.token_file_round_trip,
        jobs.infilling_round_trip,
        jobs.shared_prefixes,
    ]
    steps = {
        job.__name__: partial(lambda job: job(spark, input_dir).collect(), job)
        for job in all_jobs
    }
    assert run_concurrently(spark, steps) == dict.fromkeys(steps, [])
