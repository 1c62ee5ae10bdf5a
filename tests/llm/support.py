"""Test table builders and brute-force helpers. All texts here are synthetic."""

import random
import re
from itertools import combinations

import pyarrow as pa

# Column names that operators use internally and that input tables may also contain.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "node",
        "group",
        "count",
        "kept",
        "size",
        "removed",
        "ids",
        "language",
        "words",
    ),
    *("leaf", "tree", "index", "proof", "phrase", "block", "keys"),
)
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
        *((name, pa.string()) for name in CONFLICTING_COLUMN_NAMES),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "It's  they'll\n\n  'l 're don't 12345 3.14  ",
    "nul\x00byte \x1c\x1f \x85 no\xa0break wide   é ñ́ İ ß",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧 <|endoftext|>",
    "a" * 3000 + " " * 700 + "=-" * 900,
]


def documents(spark, rows):
    """Build a documents DataFrame from texts (ids start at 0) or tuples of the leading columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    defaults = {
        "lang": "en",
        "source": "example.org",
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "theirs"),
    }
    table = pa.Table.from_pylist(
        [defaults | dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_random_words(seed, count):
    """Generate random words that are very unlikely to collide within or across seeds."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(rng.choice([24, 40, 90])):x}" for _ in range(count)]


def apply_random_edits(words, seed, n_edits):
    words = list(words)
    for i, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        generate_random_words(f"e{seed}", 99),
    ):
        words[i] = word
    return words


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def word_spans(text):
    return [match.span() for match in re.finditer(rb"\S+", (text or "").encode())]


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_similar_pairs(sets, threshold_percent=80):
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sets.items(), 2)
        if a
        and (100 + threshold_percent) * len(a & b)
        >= threshold_percent * (len(a) + len(b))
    ]


def find_similarity_clusters(sets, threshold_percent=80):
    """Return the connected components of the Jaccard similarity graph, comparing all pairs."""
    return find_connected_components(sets, find_similar_pairs(sets, threshold_percent))
