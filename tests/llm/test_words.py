import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carebill.llm.arrays import spans
from carebill.llm.words import WordSpans, build_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, letter_words, spaced_words

TEXTS = st.lists(st.none() | st.text("aAbéÉ \n\t.\x00—", max_size=40), max_size=6)


def assert_hashes_match_words(hashes, expected):
    assert hashes.sizes.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            hashes.values.tolist(),
            (w for words in expected for w in words),
            strict=True,
        )
    )
    assert len(pairs) == len({h for h, _ in pairs}) == len({word for _, word in pairs})


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    column = pa.array(texts, pa.string())
    assert_hashes_match_words(
        WordSpans.between_spaces(column).hashes(), list(map(spaced_words, texts))
    )
    assert_hashes_match_words(
        WordSpans.of_letters(column).hashes(), list(map(letter_words, texts))
    )


def test_long_words_are_hashed_without_truncation():
    a, b, c = (letter * 8 for letter in "abc")
    texts = [*EDGE_CASE_TEXTS, "x" * 69_999 + "y", a + b + c, a + c + b]
    hashes = WordSpans.between_spaces(pa.array(texts)).hashes()
    assert_hashes_match_words(hashes, list(map(spaced_words, texts)))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, shingle_size):
    expected = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    actual = [
        row.tolist()
        for row in build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    assert all(row == sorted(set(row)) for row in actual)
    overlaps = [len(set(a) & set(b)) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def test_spans_cover_all_rows_without_splitting_any():
    assert list(spans([4, 4, 4, 30, 0, 1], 10)) == [(0, 3), (3, 4), (4, 6)]
    assert list(spans([], 10)) == []
