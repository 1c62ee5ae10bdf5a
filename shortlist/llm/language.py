"""Language identification that combines a text's content with its source metadata.

By Bayes' rule, the posterior probability of a language is proportional to the product of

- the likelihood of the text's letter trigrams,
- the likelihood of the language declared in its markup,
- the likelihood of its URL's country-code suffix, and
- a prior from the other texts on its host, smoothed towards its domain, suffix and the corpus.

Trigram evidence dominates for long texts, and metadata for short ones. The class ``und``
(undetermined) represents no known language and assumes a uniform trigram distribution.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exists,
    exp,
    from_json,
    lit,
    log,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shortlist import settings, workers
from shortlist.functions.columns import evaluate_once
from shortlist.kernels.arrays import from_matrix, list_offsets
from shortlist.llm.documents import (
    map_text_batches,
    deduplicate_by_id,
    materialize,
    to_utf8_bytes,
    sanitize_text,
)
from shortlist.llm.web import COUNTRY_LANGUAGES, extract_domain_parts, primary_language

UNDETERMINED = "und"
BUCKET_BITS = 16
SMOOTHING = 0.1
# Each byte belongs to three trigrams, so summing their log-likelihoods counts it three times.
OVERLAP = 3
LEVELS = ("suffix", "domain", "host")
LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class FusionConfig:
    """Weights for combining text and metadata evidence.

    The odds set how strongly a declared language or a suffix favours a language over any other.
    ``prior_strength`` is the pseudo-count, in texts, that each level gives to its parent level.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    prior_strength: float = 10.0
    min_confidence: float = 0.65


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against ``und``, per language and trigram hash bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's log-likelihoods: ``und`` first, then one per language."""
        counts, buckets = _extract_trigrams(texts)
        has_trigrams = counts > 0
        sums = np.zeros((len(texts), len(self.languages) + 1))
        for idx, ratios in enumerate(self.log_ratios, 1):
            sums[has_trigrams, idx] = np.add.reduceat(
                ratios.take(buckets), list_offsets(counts)[has_trigrams]
            )
        return sums / OVERLAP


def fit_trigram_model(
    labelled: DataFrame, rows_per_language: int = 20_000
) -> TrigramModel:
    """Fit naive Bayes to ``text`` and ``lang``, using up to about ``rows_per_language`` rows each.

    Rows are sampled by a hash of their text. Rows without a language are skipped; if none remain,
    the model classifies every text as undetermined.
    """
    df = labelled.select(
        primary_language(col("lang")).alias("lang"), sanitize_text().alias("text")
    )
    df = df.filter(col("lang") != UNDETERMINED)
    language_counts = materialize(df.groupBy("lang").count(), "languages")
    if language_counts.count() * 4 * 2**BUCKET_BITS > settings.broadcast_bytes(
        labelled.sparkSession
    ):
        raise ValueError(
            f"a model of so many languages exceeds {settings.BROADCAST_BYTES_KEY}"
        )
    languages = tuple(sorted(row.lang for row in language_counts.collect()))
    is_sampled = pmod(xxhash64("text"), col("count")) < rows_per_language
    sample = (
        df.join(broadcast(language_counts), "lang")
        .filter(is_sampled)
        .select("lang", "text")
    )

    def count_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, buckets = _extract_trigrams(to_utf8_bytes(batch["text"]))
        language_idx = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        histogram = np.bincount(
            np.repeat(language_idx << BUCKET_BITS, counts) + buckets
        )
        return pa.record_batch(
            {"cell": np.flatnonzero(histogram), "n": histogram[histogram > 0]}
        )

    sparse_counts = (
        map_text_batches(sample, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    # Interpolate with ``und`` so an unseen trigram has the same penalty for any sample size.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = (1 - SMOOTHING) * frequencies * 2**BUCKET_BITS + SMOOTHING
    return TrigramModel(languages, np.log(ratios).astype(np.float32))


def identify_languages(
    records: DataFrame,
    model: TrigramModel,
    keys: Sequence[str] = ("doc_id",),
    declared_col: str = "lang",
    url_col: str = "source",
    rules: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``keys``, ``language``, ``confidence``, ``text_language`` and ``kept``.

    ``declared_col`` names a column of language tags and ``url_col`` one of URLs or host names;
    ``web.parse_pages`` extracts both from raw pages. ``confidence`` is the posterior probability
    of ``language``, and ``text_language`` is the prediction from the text alone. A row is ``kept``
    if its language is determined with at least ``rules.min_confidence``.

    Texts without letters, including null and empty ones, are ``und``. Long texts are not truncated.
    A null or unknown tag or suffix adds no evidence, and rows without a URL share one prior. Ties
    go to ``und``, then to the first language alphabetically. Every row gets a result, regardless of
    its keys. Other columns are ignored, and empty input gives an empty result. Texts are not
    shuffled.
    """
    labels = [UNDETERMINED, *model.languages]
    broadcast_model = workers.share(records.sparkSession, model)
    df = records.select(
        struct(*keys).alias("key"),
        primary_language(col(declared_col)).alias("declared"),
        *(
            level.alias(name)
            for name, level in extract_domain_parts(col(url_col)).items()
        ),
        sanitize_text().alias("text"),
    )

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        evidence = from_matrix(
            broadcast_model.value.evidence(to_utf8_bytes(batch["text"]))
        )
        return batch.drop_columns("text").append_column("evidence", evidence)

    scored = map_text_batches(
        df, score_batch, f"{df.drop('text').schema.toDDL()}, evidence array<double>"
    )
    has_letters = exists("evidence", lambda value: value != 0)
    vote = when(has_letters, _argmax(col("evidence")))
    scored = materialize(scored.withColumn("vote", vote), "language-evidence")

    df = scored.join(_count_votes_by_host(scored, len(labels)), "host")
    df = df.withColumn("scores", _log_posteriors(labels, rules))
    language = when(has_letters, lit(labels)[_argmax(col("scores"))]).otherwise(
        UNDETERMINED
    )
    confidence = when(has_letters, _max_probability(col("scores"))).otherwise(1.0)
    return df.select(
        "key.*",
        language.alias("language"),
        confidence.alias("confidence"),
        lit(labels)[coalesce("vote", lit(0))].alias("text_language"),
        ((language != UNDETERMINED) & (confidence >= rules.min_confidence)).alias(
            "kept"
        ),
    )


def drop_unidentified(
    documents: DataFrame, model: TrigramModel, rules: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the documents kept by ``identify_languages``, one per id, with ``lang`` corrected.

    Only predictions that drop or relabel a document are joined back. These are usually few enough
    for Spark to broadcast, which avoids shuffling the texts.
    """
    documents = deduplicate_by_id(documents)
    predictions = identify_languages(documents, model, ["doc_id", "lang"], rules=rules)
    changes = predictions.filter("NOT (kept AND lang <=> language)").select(
        "doc_id", "language", "kept"
    )
    packed = documents.select("doc_id", struct("*").alias("row"))
    packed = packed.join(
        materialize(changes, "language-changes"), "doc_id", "left"
    ).filter("kept IS NOT FALSE")
    corrected = col("row").withField("lang", coalesce("language", "row.lang"))
    return packed.select(corrected.alias("row")).select("row.*")


def _count_votes_by_host(scored: DataFrame, num_classes: int) -> DataFrame:
    """Count the text-only predictions per class for each host, its domain, suffix and corpus."""
    vote_counts = array(*(count_if(col("vote") == idx) for idx in range(num_classes)))
    host_votes = materialize(
        scored.groupBy(*LEVELS).agg(vote_counts.alias("host_votes")), "host-votes"
    )
    vote_sums = array(*(F.sum(col("host_votes")[idx]) for idx in range(num_classes)))
    corpus_votes = [count or 0 for count in host_votes.agg(vote_sums).first()[0]]
    votes = host_votes.withColumn("corpus_votes", lit(corpus_votes).cast("array<long>"))
    for level in LEVELS[:-1]:
        level_votes = materialize(
            host_votes.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
            f"{level}-votes",
        )
        votes = votes.join(level_votes, level)
    return materialize(votes.drop(*LEVELS[:-1]), "votes")


def _log_posteriors(labels: list[str], rules: FusionConfig) -> Column:
    """Return the unnormalized log posterior of each class."""
    languages_by_suffix = from_json(
        lit(json.dumps(COUNTRY_LANGUAGES)), "map<string, array<string>>"
    )

    def add_metadata_evidence(text_evidence: Column, idx: Column) -> Column:
        label = lit(labels)[idx]
        declared_odds = when(col("declared") == label, rules.declared_odds).otherwise(
            1.0
        )
        matches_suffix = array_contains(languages_by_suffix[col("suffix")], label)
        return text_evidence + log(
            declared_odds * when(matches_suffix, rules.suffix_odds).otherwise(1.0)
        )

    priors = _smoothed_priors(len(labels), rules.prior_strength)
    return zip_with(
        transform("evidence", add_metadata_evidence),
        priors,
        lambda log_lik, prior: log_lik + log(prior),
    )


def _smoothed_priors(num_classes: int, strength: float) -> Column:
    """Compute priors from leave-one-out vote shares, smoothing each level towards its parent."""

    def exclude_own_vote(votes: Column, idx: Column) -> Column:
        return votes - col("vote").eqNullSafe(idx).cast("int")

    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return evaluate_once(
            total,
            lambda denominator: transform(weights, lambda weight: weight / denominator),
        )

    priors = array_repeat(lit(1 / num_classes), num_classes)
    for level in ("corpus", *LEVELS):
        other_votes = transform(f"{level}_votes", exclude_own_vote)
        weights = zip_with(
            other_votes, priors, lambda votes, prior: votes + strength * prior
        )
        priors = evaluate_once(weights, normalize)
    return priors


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _max_probability(scores: Column) -> Column:
    def sum_shifted_exp(max_score: Column) -> Column:
        return aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )

    return 1 / evaluate_once(array_max(scores), sum_shifted_exp)


def _extract_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of letter-centred byte trigrams, and a flat array of buckets."""
    data = np.frombuffer(
        b" %b " % b" ".join(texts).translate(LETTERS_ONLY_TABLE), np.uint8
    )
    data_u32 = data.astype(np.uint32)
    hashes = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]) * np.uint32(
        0x9E3779B1
    )
    letter_positions = np.flatnonzero(data[1:-1] != ord(" "))
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    buckets = (hashes.take(letter_positions) >> (32 - BUCKET_BITS)).astype(np.intp)
    return np.diff(np.searchsorted(letter_positions, text_ends), prepend=0), buckets
