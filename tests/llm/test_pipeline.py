from __future__ import annotations

import inspect
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from cardwright.llm import queries
from cardwright.llm.__main__ import JOBS, main
from cardwright.llm.token_files import read_token_files
from cardwright.sources.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import executed_plan, collect_sorted_values


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    docs_df = documents(spark, make_edge_case_rows())
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        ids_by_stage[name] = [
            doc_id
            for doc_id in collect_sorted_values(docs_df, "doc_id")
            if doc_id != -9
        ]
    assert ids_by_stage["language_id"] == [None, 1, 2, 6, 7, 7, 8, 8]
    assert ids_by_stage["simhash_dedup"] == [None, 1, 2, 6, 7, 8, 8]
    assert ids_by_stage["decontamination"] == [None, 2, 6, 7, 8, 8]
    assert (
        set(ids_by_stage["source_mixing"]) == set(ids_by_stage["decontamination"])
        and ids_by_stage["source_mixing"].count(2) == 2
    )
    assert ids_by_stage["token_files"] == ids_by_stage["source_mixing"]


def test_pipeline_writes_contiguous_token_stream_without_near_duplicates_or_contamination(
    spark, sample, output
):
    index = corpus_pipeline.run(spark, sample, output).orderBy("start").collect()
    assert [row.start for row in index] == list(
        accumulate((row.n_tokens for row in index[:-1]), initial=0)
    )
    assert [row.doc_id for row in index] == collect_sorted_values(
        read_token_files(spark, output), "doc_id"
    )
    duplicate_ids = collect_sorted_values(
        queries.simhash_components(spark, sample).where("doc_id != component_id"),
        "doc_id",
    )
    contaminated_ids = collect_sorted_values(
        queries.benchmark_contamination(spark, sample).where("contaminated"), "doc_id"
    )
    assert (
        index
        and duplicate_ids
        and contaminated_ids
        and {*duplicate_ids, *contaminated_ids}.isdisjoint(row.doc_id for row in index)
    )


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert result_df.columns[0] in ("doc_id", "page_id") and result_df.collect() == []


@pytest.mark.parametrize(
    "job", [queries.benchmark_contamination, queries.document_quality]
)
def test_decontamination_and_quality_run_no_python_on_executors(
    spark, odd_corpus, monkeypatch, job
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(executed_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(executed_plan(job(spark, odd_corpus)))
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian")
    )


def test_cli_exposes_every_job_and_writes_output(spark, odd_corpus, output):
    assert len(JOBS) == 10 and all(inspect.getdoc(job) for job in JOBS.values())
    main(["document_quality", "--input", odd_corpus, "--output", output])
    assert spark.read.parquet(output).count() == len(make_edge_case_rows())
