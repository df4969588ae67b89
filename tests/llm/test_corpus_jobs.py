"""End-to-end tests for the corpus jobs and pipeline. Injected toxic terms and credentials are synthetic."""

import hashlib
import os
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from aerotally.llm.corpus import SCHEMAS
from aerotally.llm.pieces import DEFAULT_MODEL
from tests.llm.support import apply_random_edits, random_text, table
from tests.support import rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def column(sample_data):
    """Return a function that reads one column of a sample table into a dict keyed by the table's id."""

    def read_column(table_name, column_name):
        arrow_table = pq.read_table(f"{sample_data}/{table_name}.parquet")
        return dict(
            sorted(
                zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
            )
        )

    return read_column


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 100) for doc_id in range(200)}
    benchmark_item = random_text(rng, 25)
    toxic_texts = {
        doc_id: f"{random_text(rng, 50)} grobble {random_text(rng, 50)}"
        for doc_id in range(200, 280)
    }
    duplicates_and_leaks = {
        300: clean_texts[0],
        301: apply_random_edits(rng, clean_texts[1], 1),
        302: f"{random_text(rng, 70)} {benchmark_item}",
    }
    texts = (
        clean_texts
        | toxic_texts
        | duplicates_and_leaks
        | {303: "use password=hunter22 here", 304: None, 305: ""}
    )
    records = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (2, clean_texts[2]), (None, "no id")]
    ]
    labels = [(doc_id, None, int(doc_id in toxic_texts)) for doc_id in range(20, 270)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=records,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    expected = clean_texts | {
        303: "use password=[REDACTED] here",
        304: "",
        305: "",
        None: "no id",
    }
    actual = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
    assert [(doc_id, library.decode(ids)) for doc_id, ids in actual] == list(
        expected.items()
    )


def test_stages_preserve_schema_on_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = [
        stage_fn(spark, docs, corpus_dir) for _, stage_fn in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert all(result.isEmpty() for result in results)
