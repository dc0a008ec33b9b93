"""Validate the corpus queries on a realistic dataset against reference SQL, brute-force results and held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.builders import get_query_plan
from tests.comparison import assert_matches_sql, running_ahead
from tests.llm.test_credentials import brute_force_standalone_secrets
from tests.llm.test_embedding_dedup import brute_force_pairs
from tests.llm.test_near_dedup import brute_force_groups
from tests.llm.test_token_store import expected_stream
from tests.llm.texts import brute_force_components, extract_words
from tripmill.llm import queries
from tripmill.llm.sql import WORDS_OUTSIDE_REPEATS


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_data):
    with running_ahead(request, spark, sample_data) as futures:
        yield futures


@pytest.fixture(scope="module")
def docs(sample_data):
    return (
        pd.read_parquet(f"{sample_data}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def result(query, outcomes):
    """Return the output of the query under test as a pandas DataFrame indexed by ID."""
    result_pdf = outcomes[query].result().rows.to_pandas()
    return result_pdf.set_index(result_pdf.columns[0]).sort_index()


def parametrize_queries(*selected_queries):
    return pytest.mark.parametrize("query", selected_queries)


@parametrize_queries(queries.packed_tokens)
def test_stored_tokens_match_tokenizer_output(result, docs):
    stream = expected_stream(docs.text.items())
    assert list(result.itertuples()) == [
        (*metadata, zlib.crc32(np.array(token_ids, "<u4")))
        for *metadata, token_ids in stream
    ]


@parametrize_queries(queries.embedding_duplicates)
def test_embedding_duplicate_groups_match_brute_force(result, sample_data):
    vectors = (
        pd.read_parquet(f"{sample_data}/embeddings.parquet")
        .set_index("vec_id")
        .sort_index()
        .embedding
    )
    pairs = [
        (vectors.index[a], vectors.index[b])
        for a, b in brute_force_pairs(np.stack(vectors).astype(float))
    ]
    link_counts = Counter(node for pair in pairs for node in pair)
    component_ids = brute_force_components(vectors.index, pairs)
    assert list(result.itertuples()) == [
        (node, link_counts[node], component_id, node == component_id)
        for node, component_id in component_ids.items()
    ]


@parametrize_queries(queries.repeated_passages)
def test_passage_deduplication_matches_reference_sql(query, outcomes, sample_data):
    assert_matches_sql(
        outcomes[query].result().rows, WORDS_OUTSIDE_REPEATS, sample_data
    )


@parametrize_queries(queries.quality_scores)
def test_held_out_quality_is_predicted(result, docs, sample_data):
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.7)).all()
    )
    held_out = (
        pd.read_parquet(f"{sample_data}/labels.parquet")
        .join(result, "doc_id")
        .query("held_out")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


@parametrize_queries(queries.document_languages)
def test_held_out_languages_are_predicted(result, docs):
    assert result.score.between(0, 1).all()
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.97


@parametrize_queries(queries.document_licenses)
def test_detects_license_notices_without_false_positives(result, docs):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License",
        "GPL-3.0": "under the GNU General Public License",
        "CC-BY-NC-4.0": "under CC BY-NC",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    for name, notice in notices.items():
        is_detected = result.licenses.str.contains(name, na=False)
        has_notice = docs.text.str.contains(notice)
        assert (
            is_detected[has_notice].mean() > 0.8 and not is_detected[~has_notice].any()
        )


@parametrize_queries(queries.secret_spans)
def test_standalone_secrets_match_brute_force(result, docs):
    for row, text in zip(result.itertuples(), docs.text, strict=True):
        spans = [
            ":".join(map(str, finding))
            for finding in brute_force_standalone_secrets(text)
        ]
        counts = Counter(span.partition(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


@parametrize_queries(queries.near_duplicates)
def test_near_duplicate_groups_match_brute_force(result, docs):
    assert {
        doc_id: tuple(values) for doc_id, *values in result.itertuples()
    } == brute_force_groups(docs.text.to_dict())


@parametrize_queries(queries.source_mix)
def test_each_source_meets_target_within_sampling_error(result, docs):
    assert result["size"].tolist() == [len(extract_words(text)) for text in docs.text]
    assert result.groupby("source").target.first().sum() == pytest.approx(
        result["size"].sum()
    )
    for _, source in result.groupby("source"):
        rate = source.target.iloc[0] / source["size"].sum()
        assert set(source.copies) <= {np.floor(rate), np.ceil(rate)} and rate <= 3
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 2 * np.linalg.norm(
            source["size"]
        )


@parametrize_queries(queries.benchmark_leaks)
def test_flags_contaminated_documents_but_not_unrelated_ones(result, docs, sample_data):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    items = pd.read_parquet(f"{sample_data}/benchmark.parquet").text
    contains_item = docs.text.map(lambda text: any(item in text for item in items))
    is_unrelated = docs.text.map(extract_ngrams).map(
        set().union(*map(extract_ngrams, items)).isdisjoint
    )
    assert (
        contains_item.any()
        and result.contaminated[contains_item].all()
        and not result.contaminated[is_unrelated].any()
    )


@parametrize_queries(
    queries.document_licenses, queries.secret_spans, queries.source_mix
)
def test_scan_and_mixing_plans_avoid_python_udfs_and_cross_joins(query, outcomes):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_query_plan(outcomes[query].result().result),
    )
