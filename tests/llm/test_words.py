"""Test word tokenization against regular expressions, word hashing and batch splitting."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapemart.llm.arrays import split_batches
from tapemart.llm.words import split_on_punctuation, split_on_space

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAzZ09 .,-\t\n\x0b\x00\x1cé’ 漢😀", max_size=40),
    min_size=1,
    max_size=8,
)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None, derandomize=True)


def group_words_by_text(words):
    strings = words.strings().to_pylist()
    return [strings[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokenizers_match_regex_on_sliced_array(texts):
    sliced = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert group_words_by_text(split_on_space(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    word_pattern = r"(?:[aAzZ09é漢😀]|(?<=[09])[.,](?=[09]))+"
    assert group_words_by_text(split_on_punctuation(sliced)) == [
        re.findall(word_pattern, text or "") for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = split_on_space(
        pa.array(
            [*texts, "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb"], pa.string()
        ),
        True,
    )
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_split_batches_splits_on_row_boundaries_and_keeps_all_rows():
    batch = pa.record_batch({"text": ["x" * 500, None, "y" * 5000, "", "z"]})
    chunks = list(split_batches([batch, batch.slice(0, 0)], text_bytes=1000))
    assert [len(chunk) for chunk in chunks] == [3, 2]
