"""Test that oversized groups of templated pages take linear work without missing similar pairs."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shortlist.llm import linking
from shortlist.llm.jaccard_join import jaccard_classes
from shortlist.llm.near_duplicates import near_duplicate_classes
from shortlist.llm.similarity import find_verified_clusters
from shortlist.settings import BLOCK_ROWS_KEY
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_random_words,
    shingles,
    find_similarity_clusters,
)
from tests.support import session_settings


@pytest.fixture
def shipped(monkeypatch):
    """Record the payload bytes shuffled in each round of tile comparisons."""
    payload_sizes = []
    link_tiles = linking._link_tiles

    def measure_and_link(tiles_df, verifier):
        payload_sizes.append(
            tiles_df.agg(F.sum(octet_length("payload"))).first()[0] or 0
        )
        return link_tiles(tiles_df, verifier)

    monkeypatch.setattr(linking, "_link_tiles", measure_and_link)
    return payload_sizes


def pages(suffix_lengths):
    template = generate_random_words("template", 200)
    return [
        " ".join([*template, *generate_random_words(seed, length)])
        for seed, length in enumerate(suffix_lengths)
    ]


@pytest.mark.parametrize(
    "classify, percent, own_lengths",
    [
        (near_duplicate_classes, 80, [40] * 600),
        (near_duplicate_classes, 80, [30 + i % 20 for i in range(599)] + [12]),
        (jaccard_classes, 90, [12 + i % 8 for i in range(599)] + [6]),
    ],
    ids=["no links", "links through one short page", "parity sketches"],
)
def test_shuffle_size_is_bounded_for_templated_pages(
    spark, shipped, classify, percent, own_lengths
):
    texts = pages(own_lengths)
    with session_settings(spark, {BLOCK_ROWS_KEY: "256"}):
        actual = collect_by_id(classify(documents(spark, texts), 4, percent / 100))
    expected = find_similarity_clusters(
        {doc_id: shingles(text, 4) for doc_id, text in enumerate(texts)}, percent
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    # Comparing against all 38 blocks would shuffle every text 38 times.
    assert sum(shipped) < 2.5 * sum(map(len, texts))


@pytest.mark.parametrize("percent", [50, 80])
def test_mixed_group_components_match_brute_force(spark, percent):
    rng = random.Random(percent)
    bases = [generate_random_words(base, 30) for base in "abc"]
    variants = [
        apply_random_edits(rng.choice(bases), seed, rng.randrange(1, 15))[
            rng.randrange(6) :
        ]
        for seed in range(250)
    ]
    texts = dict(
        enumerate(map(" ".join, [*variants, *(words[1:] for words in variants[:40])]))
    )
    rows = [(0, node, 0.1, text) for node, text in texts.items()]
    members_df = spark.createDataFrame(
        rows, "group long, node long, load double, payload string"
    )
    actual = dict(
        find_verified_clusters(
            linking.with_block_counts(members_df), 1, percent / 100
        ).collect()
    )
    expected = find_similarity_clusters(
        {node: shingles(text, 1) for node, text in texts.items()}, percent
    )
    assert {node: actual.get(node, node) for node in texts} == expected
    assert 20 < len(set(expected.values())) < 240
