import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import extract_words
from tripmill.llm.words import Words

texts_strategy = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n\x0b\x0c\r\x1f\u00a0", max_size=40), max_size=6
)


@given(texts_strategy)
@settings(deadline=None, database=None)
def test_splits_words_and_hashes_them_without_collisions(batch):
    words = Words(pa.array(batch, pa.string()))
    expected = [word for text in batch for word in extract_words(text)]
    assert words.counts.tolist() == [len(extract_words(text)) for text in batch]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words(pa.array(variants)).hashes)) == 100


def test_ngram_hash_is_position_independent_and_order_sensitive():
    original, shifted, reordered = Words(pa.array(["a b c", "x a b c b a"])).run_hashes(
        np.array([0, 4, 6]), 3
    )
    assert original == shifted != reordered
