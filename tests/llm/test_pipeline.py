"""The stages of the corpus pipeline on odd documents and on the sample."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, data_dir, odd_docs, no_docs, name, stage):
    for docs in (odd_docs, no_docs):
        out = stage(spark, docs, f"{data_dir}/sf0.01")
        if name == "packing":
            assert out.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        else:
            assert out.columns == docs.columns and out.count() <= docs.count()


def test_pipeline_packs_what_is_left(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.01")
    left = pieces.select("doc_id").distinct().count()
    assert 500 < left < 900
