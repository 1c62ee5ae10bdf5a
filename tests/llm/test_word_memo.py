from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import word_memo

# Generate words that differ only in trailing zero bytes or beyond the cache key length.
PREFIX_STRATEGY = st.sampled_from(["", "\0" * 22, "a" * 21, "a" * word_memo.KEY_BYTES])
WORD_STRATEGY = st.builds(
    str.__add__, PREFIX_STRATEGY, st.text("\0aé", min_size=1, max_size=3)
).map(str.encode)


def bytes_as_ids(words):
    values = words.to_pylist()
    return np.array([len(word) for word in values]), np.array(
        [*b"".join(values)], np.uint32
    )


def assert_memo_lookup(cache, words):
    data = b"".join(words)
    sizes = [len(word) for word in words]
    lengths, ids = cache.look_up(np.frombuffer(data, np.uint8), np.cumsum([0, *sizes]))
    assert (lengths.tolist(), ids.tolist()) == (sizes, [*data])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(WORD_STRATEGY, max_size=12), max_size=6))
def test_slot_collisions_and_full_pool_do_not_change_token_ids(batches):
    with mock.patch.multiple(word_memo, SLOT_BITS=1, POOL_IDS=150):
        cache = word_memo.WordTokenCache(bytes_as_ids)
        for words in batches:
            assert_memo_lookup(cache, words)


def test_encodes_only_cache_misses_and_long_words_once_per_batch():
    encode = mock.Mock(side_effect=bytes_as_ids)
    long_word = b"x" * word_memo.KEY_BYTES
    cache = word_memo.WordTokenCache(encode)
    assert_memo_lookup(cache, [b"one", b" two", b"one", long_word])
    assert_memo_lookup(cache, [b" two", long_word, b" three", long_word, b"one"])
    assert encode.call_args.args[0].to_pylist() == [long_word, b" three"]
