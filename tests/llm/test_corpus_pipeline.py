"""End-to-end tests for the corpus pipeline, using documents that exercise all five stages."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
)
from tests.support import table
from tripmart.llm.corpus import read_table
from tripmart.llm.queries import TOKENIZER
from tripmart.llm.tasks import materialize
from tripmart.llm.tokens import TOKEN_ID, get_tokenizer_path

# The password and the low-quality uppercase text are synthetic test data.
SECRET = "Made-Up-9x7Q"
CLEAN_DOCS = [(seed, generate_text(seed, 100 + seed)) for seed in range(20)]
LOW_QUALITY_DOCS = [
    (seed, generate_text(seed, 80 + seed).upper().replace(" ", "!! "))
    for seed in range(20, 30)
]
DEFECTIVE_DOCS = [
    (30, CLEAN_DOCS[0][1]),
    (31, replace_random_words(CLEAN_DOCS[1][1], 1, 1)),
    (32, f"{generate_text(32, 100)} {generate_text(99, 20)}"),
    (33, f"{generate_text(33, 100)} password={SECRET}"),
]


def write_corpus(spark, output_dir, rows) -> str:
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[:15]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:6]
    ]
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(
        spark, "item_id bigint, text string", [(1, generate_text(99, 40))]
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.mark.slow
def test_each_stage_changes_only_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DEFECTIVE_DOCS + edge_case_documents(),
    )
    expected_dropped_ids = {
        "quality_rules": [*range(20, 30), 9001, 9002, 9003, 9004, 9006, None],
        "near_duplicates": [30, 31, 9010],
        "decontamination": [32],
        "secret_scan": [],
    }
    docs = read_table(spark, data_dir, "documents")
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage_fn(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        assert_rows_equal(
            docs.select("doc_id").exceptAll(result_df.select("doc_id")).collect(),
            zip(expected_dropped_ids[name]),
        )
        assert [row.doc_id for row in result_df.exceptAll(docs).collect()] == (
            [33] if name == "secret_scan" else []
        )
        docs = result_df
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id").collect(),
        docs.select("doc_id").collect(),
    )


@pytest.mark.slow
def test_packed_sequences_decode_to_clean_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + DEFECTIVE_DOCS),
    )
    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for row in packed_df.orderBy("piece").collect():
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, TOKEN_ID).tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == dict(CLEAN_DOCS) | {
        33: DEFECTIVE_DOCS[-1][1].replace(SECRET, "[REDACTED]")
    }


@pytest.mark.slow
def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
