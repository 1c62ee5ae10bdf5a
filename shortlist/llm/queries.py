"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full table."""

from __future__ import annotations

import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from shortlist import workers
from shortlist.kernels.arrays import to_ragged
from shortlist.llm import bpe
from shortlist.llm.chat import render_perspectives
from shortlist.llm.collocations import mine_collocations, top_collocations
from shortlist.llm.decontamination import find_leaks
from shortlist.llm.jaccard_join import jaccard_classes
from shortlist.llm.language import fit_trigram_model, identify_languages
from shortlist.llm.licenses import scan_licenses
from shortlist.llm.near_duplicates import near_duplicate_classes
from shortlist.llm.passages import remove_repeated_passages
from shortlist.llm.quality import evaluate_quality
from shortlist.llm.sharding import assign_shards
from shortlist.llm.token_store import TokenStore, write_token_store
from shortlist.llm.vocabulary import vocabulary_path
from shortlist.llm.web import parse_pages
from shortlist.operators.skew import ensure_min_partitions
from shortlist.sources.scratch import scratch_folder
from shortlist.sources.tables import load_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
PHRASES_PER_LANGUAGE = 2000
# The four most common license phrases, which the license report also counts separately.
BASE_PHRASES = ("apache license", "cc by", "gnu general public license", "mit license")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    cleaned = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["begin"]
    )
    return cleaned.select(
        "doc_id",
        size("removed").alias("n_removed"),
        removed_bytes.alias("removed_bytes"),
        sort_array(array_distinct("removed.source_doc_id")).alias("source_doc_ids"),
        col("removed").alias("spans"),
        "text",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their terms, and the positions of the common ones."""

    def join_distinct_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    scans = scan_licenses(load_table(spark, data_dir, "documents")).withColumn(
        "base", base_findings
    )
    return scans.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_distinct_labels("base.label").alias("base_labels"),
        join_distinct_labels("findings.label").alias("labels"),
        "score",
        "terms",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss masks."""
    return render_perspectives(load_table(spark, data_dir, "conversations"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a size-balanced shard and a slot. Changing the shard count moves rows."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = load_table(spark, data_dir, "documents")
    return assign_shards(documents, NUM_SHARDS, carry={"text_crc32": checksum}).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the closest match per item."""
    documents = load_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, load_table(spark, data_dir, "benchmark"))
    matches = sort_array(collect_set(struct(*leaks.drop("doc_id").columns)))
    matches_by_doc = leaks.groupBy("doc_id").agg(matches.alias("matches"))
    return (
        documents.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("matches").isNotNull().alias("contaminated"),
            coalesce(array_size("matches"), lit(0)).alias("n_matches"),
            "matches",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(load_table(spark, data_dir, "documents"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and raw page with a model fitted on the documents.

    Each row has either a ``doc_id`` or a ``page_id``. For documents, ``lang`` is used as the
    declared language and ``source`` as the host.
    """
    documents = load_table(spark, data_dir, "documents")
    records = documents.select(
        "doc_id", col("source").alias("url"), col("lang").alias("declared"), "text"
    ).unionByName(
        parse_pages(load_table(spark, data_dir, "pages")), allowMissingColumns=True
    )
    model = fit_trigram_model(documents)
    return identify_languages(records, model, ["doc_id", "page_id"], "declared", "url")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each through the index and checksum it."""
    store_dir = scratch_folder(spark, "tokens")
    documents = load_table(spark, data_dir, "documents")
    write_token_store(
        documents, store_dir, vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    store = TokenStore.open(spark, store_dir)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return workers.map_batches(
        store.fetch(store.keys(spark)), _compute_checksums, schema
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    documents = ensure_min_partitions(load_table(spark, data_dir, "documents"))
    return bpe.encode(documents, vocabulary_path(RANKS_FILE), and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    documents = load_table(spark, data_dir, "documents")
    return near_duplicate_classes(documents, shingle_words=4, threshold=0.8)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with an exact Jaccard join on three-word shingles at a 0.9 threshold."""
    documents = load_table(spark, data_dir, "documents")
    return jaccard_classes(documents, shingle_words=3, threshold=0.9)


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') w FROM documents),
starts AS (SELECT doc_id, [w[i:i + 2] FOR i IN range(1, greatest(len(w) - 1, 2))] s FROM texts),
shingles AS (SELECT DISTINCT doc_id, shingle FROM starts, unnest(s) t(shingle) WHERE shingle <> []),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT x.doc_id, y.doc_id AS other FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n, y.n HAVING 100 * count(*) >= 90 * (x.n + y.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION SELECT other, root FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(root) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- and three-word collocations per language."""
    collocations = mine_collocations(load_table(spark, data_dir, "documents"))
    return top_collocations(collocations, PHRASES_PER_LANGUAGE)


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM documents, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) t(piece)
),
phrases AS (
    SELECT lang, unnest([w[i:i + more] FOR i IN range(1, len(w) - more + 1)]) AS w
    FROM pieces, range(3) t(more)
),
counts AS (SELECT lang, w, count(*) AS f FROM phrases GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(w) = 1 GROUP BY lang),
candidates AS (SELECT lang, w, f AS a FROM counts WHERE len(w) > 1 AND f >= 10),
around AS (
    SELECT lang, unnest([w[1:2], w[2:3]]) AS w, a AS f FROM candidates WHERE len(w) = 3
),
cuts AS (
    SELECT lang, w, a, unnest(range(1, len(w))) AS k FROM candidates c
    ANTI JOIN around o ON c.lang = o.lang AND c.w = o.w AND 100 * o.f >= 50 * c.a
),
scored AS (
    SELECT c.lang, array_to_string(c.w, ' ') AS phrase, a, x.f AS l, y.f AS r,
        (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.w = c.w[1:k]
    JOIN counts y ON y.lang = c.lang AND y.w = c.w[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.w ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= {PHRASES_PER_LANGUAGE}
"""


def _compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths, token_ids = to_ragged(batch["ids"])
    token_ids_by_doc = np.split(token_ids.astype("<u4"), np.cumsum(lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": lengths,
            "ids_crc32": pa.array(map(zlib.crc32, token_ids_by_doc), pa.int64()),
        }
    )
