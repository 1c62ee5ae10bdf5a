import hashlib
import sys
import unicodedata
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shortlist.llm import bpe, perfect_hash, queries, token_store, tokenizing, word_memo
from shortlist.llm.character_classes import tiktoken_mask
from shortlist.llm.token_store import TokenStore, write_token_store
from shortlist.llm.vocabulary import vocabulary_path
from shortlist.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
)

RANKS_PATH = vocabulary_path(queries.RANKS_FILE)
TOKENIZER_PATH = vocabulary_path(queries.TOKENIZER_FILE)
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "'lresthé  \n\t\xa0\x85\x1c12.=日🙂", max_size=60
) | st.text(max_size=30)


def build_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks():
    return bpe.parse_ranks(Path(RANKS_PATH).read_bytes())


@pytest.fixture(scope="module")
def by_ranks(ranks):
    return build_reference_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def deep_codec(ranks):
    return bpe.Codec(ranks, leaf_chars=1)


@pytest.fixture(scope="module")
def by_tokenizer():
    return load_reference_tokenizer(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def batch_encoder():
    return tokenizing.BatchEncoder(Path(TOKENIZER_PATH).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_codec_with_single_character_leaves_matches_tiktoken(
    deep_codec, by_ranks, text
):
    ids = deep_codec.encode(text)
    assert ids.tolist() == by_ranks(text)
    assert deep_codec.decode(ids) == text.encode()


def test_pretokenization_matches_tiktoken_for_all_code_points():
    # In this synthetic vocabulary, a merged token shows that two bytes share one regex match.
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [prefix + token for prefix in (b"a", b"1", b"!") for token in tokens]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    chars = map(chr, range(sys.maxunicode + 1))
    encoding = build_reference_encoding(ranks)
    mismatches = []
    for char in (char for char in chars if unicodedata.category(char) != "Cs"):
        masked = tiktoken_mask()(char)
        matching_prefixes = [
            prefix
            for prefix in "a1!"
            if bpe.PRETOKENIZE_PATTERN.match(prefix + masked).end() == 2
        ] or "!"
        if (encoding.encode_ordinary(matching_prefixes[0] + char)[0] < 256) != (
            matching_prefixes == "!"
        ):
            mismatches.append(hex(ord(char)))
    assert mismatches == []


def test_recent_unicode_letters_and_digits_match_tiktoken(deep_codec, by_ranks):
    recent_chars = map(chr, sorted(tiktoken_mask().stand_ins))
    text = "".join(
        f"x{character}'s {character}'ll 1{character}\n" for character in recent_chars
    )
    ids = deep_codec.encode(text)
    assert ids.tolist() == by_ranks(text)
    assert deep_codec.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6),
)
def test_codec_matches_tiktoken_for_any_merge_order(merged_tokens, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assert bpe.Codec(ranks).encode(text).tolist() == build_reference_encoding(
        ranks
    ).encode_ordinary(text)


def test_encodes_and_decodes_edge_case_rows(spark, by_ranks):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_random_words(0, 8000))]),
        (None, "no id"),
        (3, "x"),
    ]
    encoded_df = bpe.encode(documents(spark, rows), RANKS_PATH)
    assert encoded_df.collect() == [
        (doc_id, by_ranks(text or "")) for doc_id, text in rows
    ]
    decoded = bpe.decode(encoded_df, RANKS_PATH).collect()
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]
    nulls_df = spark.createDataFrame(
        [(0, None), (1, [None, 64])], "doc_id long, ids array<int>"
    )
    assert bpe.decode(nulls_df, RANKS_PATH).collect() == [(0, b""), (1, b"a")]
    assert bpe.encode(documents(spark, []), RANKS_PATH).collect() == []


def test_round_trip_query(spark, small_dir, by_ranks):
    actual = collect_by_id(queries.bpe_round_trip(spark, small_dir))
    for row in load_table(spark, small_dir, "documents").collect():
        ids = by_ranks(row.text)
        digests = [
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), row.text)
        ]
        assert list(actual[row.doc_id].values()) == [row.doc_id, len(ids), *digests]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_batch_encoder_matches_reference_tokenizer(batch_encoder, by_tokenizer, texts):
    lengths, ids = batch_encoder.encode([text.encode() for text in texts])
    assert lengths.tolist() == [len(by_tokenizer(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in by_tokenizer(text)]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_eviction_preserves_encoding_across_tokenizers(name, monkeypatch):
    monkeypatch.setattr(word_memo, "SLOT_BITS", 3)
    monkeypatch.setattr(word_memo, "POOL_IDS", 400)
    path = vocabulary_path(name)
    encoder = tokenizing.BatchEncoder(Path(path).read_bytes())
    reference_encode = load_reference_tokenizer(path)
    for seed in range(6):
        text = " ".join(generate_random_words(seed % 3, 30))
        assert encoder.encode([text.encode()])[1].tolist() == reference_encode(text)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 50_000])
def test_hash_is_minimal_and_perfect(size):
    for keys in (
        np.arange(size),
        np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size),
    ):
        pilots = perfect_hash.find_pilots(keys)[
            perfect_hash.compute_buckets(keys, size)
        ]
        assert sorted(perfect_hash.compute_slots(keys, pilots, size)) == list(
            range(size)
        )


def test_store_writes_raw_ids_in_order_and_handles_missing_keys(
    spark, tmp_path, by_tokenizer
):
    texts = dict(zip(range(5, -99, -3), EDGE_CASE_TEXTS)) | {
        2**62: " ".join(generate_random_words(0, 30_000))
    }
    docs_df = documents(spark, [*texts.items(), (None, "no id"), (-4, "x"), (-4, "y")])
    write_token_store(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=2, shards=3)
    store = TokenStore.open(spark, str(tmp_path))
    expected = {
        doc_id: [*by_tokenizer(text), 2] for doc_id, text in sorted(texts.items())
    }

    payload = b"".join(
        map(Path.read_bytes, sorted(Path(urlparse(store.uri).path).glob("*.ids")))
    )
    all_tokens = np.frombuffer(payload, "<u2").tolist()
    assert all_tokens == [token for ids in expected.values() for token in ids]
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(missing_id) is None for missing_id in range(100, 200))
    assert sorted(collect_by_id(store.keys(spark))) == list(expected)

    lookup_keys = [*list(expected)[::2], 5, 5, 77, None]
    fetched = store.fetch(
        spark.createDataFrame([(key,) for key in lookup_keys], "doc_id long")
    ).collect()
    assert sorted(row.doc_id for row in fetched) == sorted(lookup_keys[:-2])
    for doc_id, start, ids in fetched:
        assert ids == expected[doc_id] == all_tokens[start : start + len(ids)]


def test_new_version_replaces_store_even_if_empty(spark, tmp_path):
    wide_id_store = write_token_store(
        documents(spark, ["a"]), str(tmp_path), TOKENIZER_PATH, end_id=70_000
    )
    assert wide_id_store.get(0).tolist() == [64, 70_000]
    write_token_store(documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2)
    store = TokenStore.open(spark, str(tmp_path))
    assert store.get(0) is None
    assert store.fetch(store.keys(spark).union(spark.range(3))).collect() == []


def test_shard_count_scales_with_text_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "TEXT_BYTES_PER_SHARD", 1000)
    docs_df = documents(spark, ["word " * 20] * 90)
    store = write_token_store(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=2)
    assert len(store.shard_tokens) == 9 and all(store.shard_tokens)


def test_token_store_query(spark, small_dir, by_tokenizer):
    actual = collect_by_id(queries.stored_tokens(spark, small_dir))
    start = 0
    for row in load_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*by_tokenizer(row.text), 2], "<u4")
        assert list(actual.pop(row.doc_id).values()) == [
            row.doc_id,
            start,
            len(ids),
            zlib.crc32(ids),
        ]
        start += len(ids)
    assert not actual
