"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_quality import labelled_text
from tests.llm.test_token_store import expected_stream
from tests.llm.texts import generate_text, with_clashing_columns
from tripmill.llm.corpus import read_corpus_table
from tripmill.scratch import stage

BENCHMARK_TEXT = generate_text(5000, 30)


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    tables = {
        "documents": spark.createDataFrame(
            docs, "doc_id long, text string, lang string, source string"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        with_clashing_columns(df).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts, quality_labels = zip(*map(labelled_text, range(240)))
    high_quality_ids = {doc_id for doc_id, label in enumerate(quality_labels) if label}
    duplicates = {300: texts[1], 301: f"{texts[2]} kalo"}
    extra_texts = {
        302: f"{generate_text(302, 80)} {BENCHMARK_TEXT}.",
        303: " ".join(f"{generate_text(seed, 100)}." for seed in range(400, 700)),
    }
    docs = [
        (doc_id, text, None, "rare" if doc_id < 40 else None)
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        docs[4],
        *(
            (doc_id, text, "xx", None)
            for doc_id, text in (duplicates | extra_texts).items()
        ),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        list(enumerate(quality_labels)),
        [(1, BENCHMARK_TEXT), (2, None)],
    )

    outputs = [read_corpus_table(spark, corpus_dir, "documents")]
    for _, apply_stage in corpus_pipeline.STAGES:
        outputs.append(stage(apply_stage(spark, outputs[-1], corpus_dir)))
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in outputs[1:-1]
    )
    assert filtered == Counter([*high_quality_ids, 4, *duplicates, *extra_texts])
    assert deduplicated == Counter([*high_quality_ids, *extra_texts])
    assert decontaminated == Counter([*high_quality_ids, 303])
    assert {mixed[doc_id] for doc_id in high_quality_ids if doc_id < 40} == {3} and set(
        mixed
    ) < set(decontaminated)

    text_by_id = {doc_id: text for doc_id, text, *_ in docs}
    stream = expected_stream(
        (doc_id, text_by_id[doc_id]) for doc_id in sorted(mixed.elements())
    )
    assert sorted(outputs[-1].collect()) == [
        (*metadata, zlib.crc32(np.array(token_ids, "<u4")))
        for *metadata, token_ids in stream
    ]


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", None, None),
    (3, "one", None, None),
    (None, None, None, None),
] * 2


@pytest.mark.parametrize(
    ("docs", "tokens"), [([], []), (EDGE_CASE_ROWS, [(1, 0, 1), (2, 1, 1), (3, 2, 2)])]
)
def test_pipeline_handles_empty_tables_and_edge_case_rows(
    spark, tmp_path, docs, tokens
):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs, [], []))
    assert sorted(result_df.select("doc_id", "start", "n_tokens").collect()) == tokens
