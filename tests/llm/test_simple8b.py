import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill.llm.simple8b import BITS, BLOCK_SIZE, COUNTS, ESCAPE, decode, encode

run_strategy = st.tuples(
    st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    st.integers(1, 150),
)


@given(st.lists(run_strategy, max_size=30), st.data())
@settings(deadline=None, database=None)
def test_round_trips_arbitrary_values_and_slices(runs, data):
    values = [value for value, count in runs for _ in range(count)]
    packed = encode(np.array(values, np.uint64))
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert decode(packed, 0, len(values)).tolist() == values
    assert decode(packed, start, stop).tolist() == values[start:stop]


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_packs_max_values_into_one_word(selector):
    count = int(COUNTS[selector])
    bits = BITS[selector]
    assert encode(np.full(count, 2**bits - 1)).words.tolist() == [
        selector << 60 | 2 ** (count * bits) - 1
    ]


def test_first_value_occupies_least_significant_bits():
    assert encode(np.array([1, 2, 40_000, 7])).words.tolist() == [
        3 << 60 | 40_000 << 40 | 2 << 20 | 1,
        1 << 60 | 7,
    ]


def test_values_wider_than_60_bits_are_escaped():
    packed = encode(np.array([5, 2**64 - 1, 2**60], np.uint64))
    assert (packed.words >> 60).tolist() == [1, ESCAPE, ESCAPE]
    assert packed.escapes.tolist() == [2**64 - 1, 2**60]


def test_blocks_decode_independently():
    values = np.random.default_rng(1).integers(0, 50_000, 3 * BLOCK_SIZE)
    packed = encode(values)
    packed.words[: packed.block_offsets[1]] = packed.words[
        packed.block_offsets[2] :
    ] = 0
    assert (
        decode(packed, BLOCK_SIZE, 2 * BLOCK_SIZE).tolist()
        == values[BLOCK_SIZE : 2 * BLOCK_SIZE].tolist()
    )
