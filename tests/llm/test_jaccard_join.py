import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import queries
from shortlist.llm.jaccard_join import jaccard_classes
from shortlist.llm.minhash import ShingleSets
from shortlist.llm.parity import FOLDED_DTYPE, SIZE_BYTES, ParitySketcher
from shortlist.settings import BLOCK_ROWS_KEY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    shingles,
    find_similarity_clusters,
    find_similar_pairs,
)
from tests.support import assert_same_rows, run_sql, session_settings


def make_word_sets(*word_lists):
    return ShingleSets.of_texts([" ".join(words).encode() for words in word_lists], 1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.sampled_from([30, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(),
)
def test_sets_at_threshold_share_key_and_pass_sketch_filter(
    n_common, percent, split_ratio, seed
):
    n_differing = n_common * (100 - percent) // percent
    words = generate_random_words(seed, n_common + n_differing)
    split = round(split_ratio * n_differing)
    sets = make_word_sets(
        words[: split + n_common], words[split:], [], generate_random_words("other", 40)
    )
    sketcher = ParitySketcher(Fraction(percent, 100))
    left_keys, right_keys, *_ = sketcher.keys(sets).to_pylist()
    assert set(left_keys) & set(right_keys)
    signatures = sketcher.signatures(sets)
    assert sketcher.close(signatures[:2])(0).all() and sketcher.close(signatures)(0)[1]


def test_sketch_bits_match_shingle_hash_parity():
    sets = make_word_sets(generate_random_words(0, 500))
    sketcher = ParitySketcher(Fraction(9, 10))
    folded = np.frombuffer(
        sketcher.signatures(sets)[0].as_py(), FOLDED_DTYPE, offset=SIZE_BYTES
    )
    flip_counts = Counter(
        (value % 64, (value >> 32) % 16) for value in sets.hashes.tolist()
    )
    set_bits = {
        (chunk, bit)
        for chunk in range(64)
        for bit in range(16)
        if folded[chunk] >> bit & 1
    }
    assert len(folded) == 64 and set_bits == {
        position for position, count in flip_counts.items() if count % 2
    }


def test_sketches_reject_dissimilar_sets():
    sketcher = ParitySketcher(Fraction(9, 10))
    base = generate_random_words("base", 600)
    unrelated_keys = sketcher.keys(
        make_word_sets(*(generate_random_words(seed, 20 + seed) for seed in range(800)))
    )
    assert max(Counter(unrelated_keys.flatten().to_pylist()).values()) == 1
    dissimilar_sets = make_word_sets(
        base, *(apply_random_edits(base, seed, 50) for seed in range(100))
    )
    assert not sketcher.close(sketcher.signatures(dissimilar_sets))(0)[1:].any()


def test_clusters_and_link_counts_match_brute_force_across_blocks_and_bands(spark):
    base = generate_random_words("base", 200)
    chain = generate_random_words("chain", 400)
    long_words = generate_random_words("long", 60_000)
    variants = [
        *(apply_random_edits(base, seed, seed % 5) for seed in range(100)),
        *(chain[:length] for length in range(20, 400, 9)),
        long_words,
        apply_random_edits(long_words, 0, 90),
        # Relative to the first slice, the second is exactly at the threshold and the third just below.
        *(
            generate_random_words("edge", 102)[part]
            for part in (slice(102), slice(92), slice(11, 102))
        ),
    ]
    texts = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS * 2,
        "Two  Words",
        "two\nwords",
        "É",
        "é",
    ]
    random.Random(1).shuffle(texts)
    docs_df = documents(spark, [*texts, (None, texts[0]), (0, texts[0], None, None)])
    with session_settings(spark, {BLOCK_ROWS_KEY: "100"}):
        actual = jaccard_classes(docs_df, 3, 0.9, count_links=True)

    sets = {doc_id: shingles(text, 3) for doc_id, text in enumerate(texts)}
    link_counts = Counter(
        doc_id for pair in find_similar_pairs(sets, 90) for doc_id in pair
    )
    roots = find_similarity_clusters(sets, 90)
    assert_same_rows(
        actual,
        [
            (doc_id, len(shingle_set), roots[doc_id], link_counts[doc_id])
            for doc_id, shingle_set in sets.items()
        ],
    )


def test_query_matches_reference_sql(spark, learnable_dir):
    expected = run_sql(queries.JACCARD_COMPONENTS_SQL, learnable_dir)
    actual = queries.jaccard_components(spark, learnable_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_classes(documents(spark, []), threshold=0)
