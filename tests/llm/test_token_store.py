import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
)
from tripmill.llm.token_store import read_tokens, write_tokens
from tripmill.llm.tokenizing import BatchTokenizer

EOS_TOKEN_ID = 2
BY_WORD = "word_bpe_49k.json"
BY_TEXT = "byte_bpe_50k.json"


def tokenizer_file(name: str = BY_WORD) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_stream(rows, name=BY_WORD):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    start = 0
    stream = []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        stream.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return stream


def read_stored_stream(spark, path, between=None):
    rows = read_tokens(spark, path, between).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@pytest.mark.parametrize("name", [BY_WORD, BY_TEXT])
def test_round_trips_token_ids_in_document_order(spark, root, many_partitions, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 120_000),
        "a <|endoftext|> b",
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [((i - 9) * 2**33, text) for i, text in enumerate(texts)]
    write_tokens(
        with_clashing_columns(create_docs_from_rows(spark, reversed(rows))),
        root,
        tokenizer_file(name),
        EOS_TOKEN_ID,
    )
    assert len(list(Path(root, "segments").glob("*.parquet"))) > 1
    assert read_stored_stream(spark, root) == expected_stream(rows, name)


def test_writes_duplicate_rows_and_rows_with_null_id(spark, root):
    rows = [(None, "nameless"), (1, "again"), (1, "again"), (1, "other"), (2, None)]
    write_tokens(
        create_docs_from_rows(spark, reversed(rows)),
        root,
        tokenizer_file(),
        EOS_TOKEN_ID,
    )
    assert read_stored_stream(spark, root) == expected_stream(rows)
    assert read_stored_stream(spark, root, between=(0, 1)) == expected_stream(rows)[1:4]


def test_read_filters_by_doc_id_range(spark, root):
    texts = [generate_text(seed, 300) for seed in range(30)]
    write_tokens(
        create_docs_from_texts(spark, texts), root, tokenizer_file(), EOS_TOKEN_ID
    )
    assert (
        read_stored_stream(spark, root, between=(11, 14))
        == expected_stream(enumerate(texts))[11:15]
    )
    assert read_stored_stream(spark, root, between=(50, 60)) == []


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, root):
    write_tokens(
        create_docs_from_texts(spark, []), root, tokenizer_file(), EOS_TOKEN_ID
    )
    with pytest.raises(AnalysisException):
        write_tokens(
            create_docs_from_texts(spark, ["more"]),
            root,
            tokenizer_file(),
            EOS_TOKEN_ID,
        )
    assert read_stored_stream(spark, root) == []


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("tripmill.llm.tokenizing.CACHED_WORDS", 50)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    batch_tokenizer = BatchTokenizer(Path(tokenizer_file()).read_text())
    assert batch_tokenizer.works_by_word
    assert not BatchTokenizer(Path(tokenizer_file(BY_TEXT)).read_text()).works_by_word
    edge_cases = [
        *" \t\n\x0b\x1c\x85\xa0\u0301\u030c\u0958ΣİJ'sSa1.,",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
    ]
    fragment_strategy = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    @given(st.lists(st.lists(fragment_strategy, max_size=25).map("".join), max_size=5))
    @settings(deadline=None, database=None, max_examples=300)
    def assert_encodings_match(texts):
        ids, lengths = batch_tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()
