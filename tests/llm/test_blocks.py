import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lower, words
from tillhouse.llm import blocks

TEXTS = st.lists(st.text("aAb \n\x00é", max_size=60), min_size=1, max_size=6)


def make_block(texts: list[str]) -> blocks.Ragged:
    ((_, block),) = blocks.split_into_blocks(
        pa.array([f"{text}\n".encode() for text in texts])
    )
    return block


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashed = blocks.shingles(blocks.split_words(make_block(texts)).hashes, width)
    pairs = set()
    for index, text in enumerate(texts):
        terms = words(lower(text))
        grams = [
            tuple(terms[i : i + width])
            for i in range(max(len(terms) - width + 1, bool(terms)))
        ]
        pairs |= set(zip(grams, hashed[index].tolist(), strict=True))
        assert hashed.distinct()[0][index].tolist() == sorted(
            set(hashed[index].tolist())
        )
    assert (
        len(pairs) == len({gram for gram, _ in pairs}) == len({key for _, key in pairs})
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    texts = ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    texts += ["z" * i + "y" + "z" * (99 - i) for i in range(100)]
    assert len(
        set(blocks.split_words(make_block(texts)).hashes.values.tolist())
    ) == len(texts)


def test_each_text_is_stored_intact_in_exactly_one_block(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    texts = [b"skipped\n", b"a\n", b"longer than a block\n", b"\n", b"bc\n"]
    result = list(blocks.split_into_blocks(pa.array(texts)[1:]))
    assert [row_slice for row_slice, _ in result] == [slice(0, 2), slice(2, 4)]
    assert [
        block[n].tobytes() for _, block in result for n in range(len(block))
    ] == texts[1:]


def test_key_index_finds_exactly_the_indexed_keys():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    index = blocks.KeyIndex(keys[::2].copy())
    assert index.find(keys[::2]).tolist() == list(range(len(keys[::2])))
    assert (
        set(index.find(keys[1::2])) == set(blocks.KeyIndex(keys[:0]).find(keys)) == {-1}
    )
