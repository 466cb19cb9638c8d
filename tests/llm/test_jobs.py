"""Every corpus job and every stage of the pipeline, as wired, over whole tables."""

import os
import zlib

import pytest

import corpus_pipeline
from huurlens.llm import jobs

JOBS = [jobs.identify_language, jobs.remove_repeats, jobs.find_personal_data, jobs.find_credentials, jobs.find_contamination,
        jobs.judge_quality, jobs.group_near_duplicates, jobs.score_toxicity, jobs.mix_sources, jobs.group_similar]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_each_document_has_one_row(spark, sf_small, job):
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id").collect())
    rows = job(spark, sf_small).collect()
    assert sorted(r.doc_id for r in rows) == ids
    folds = {jobs.identify_language: (4, 2), jobs.score_toxicity: (3, 1)}
    if job in folds:
        n, out = folds[job]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % n == out) for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of a tokenizer")
def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns, name
        docs = kept
    texts = docs.collect()
    assert 0 < len({r.doc_id for r in texts}) < before
    folder = spark.conf.get("spark.checkpoint.dir") + "/stages"
    docs.write.parquet(folder)
    coded = corpus_pipeline.encode_tokens(spark, spark.read.parquet(folder), sf_small).collect()
    assert sorted(r.doc_id for r in coded) == sorted(r.doc_id for r in texts)
    assert [r.start for r in sorted(coded, key=lambda r: r.start)] == [
        sum(r.n_tokens for r in sorted(coded, key=lambda r: r.start)[:i]) for i in range(len(coded))]
