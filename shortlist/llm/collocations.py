"""Collocation mining, one phrase length at a time as in SETM (Houtsma and Swami, 1995).

Each length has a materialized, sorted relation of occurrences. Its phrases are counted over the
whole corpus, the occurrences are semi-joined with the frequent phrases, and the remaining rows are
merge-joined to build the next length. Phrases get unique ids rather than hashes, so every count is
exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from shortlist import settings
from shortlist.llm import occurrences
from shortlist.llm.documents import materialize, materialize_result, sanitize_text
from shortlist.operators.ordering import top_per_group
from shortlist.operators.skew import disable_broadcast
from shortlist.sources.scratch import RollingScratch

UNDETERMINED = "und"
MAX_SCORE = 1_000_000
MERGE_FAN_IN = 32


@dataclass(frozen=True)
class CollocationConfig:
    """A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times.

    It is dropped if any single longer candidate that contains it accounts for at least
    ``absorbed_percent`` percent of its count.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                f"a phrase has two words or more, and occurs at least once: {self}"
            )


def mine_collocations(
    documents: DataFrame, rules: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for each collocation.

    Texts are lowercased (A-Z only) and split into segments at ``.,;:!?`` and line breaks; a phrase
    never crosses segments. Counts are per language and include overlaps: ``a`` counts the phrase,
    ``l`` and ``r`` its left and right parts at the lowest-scoring split (the earliest on ties), and
    ``n`` all words. A split scores one million times ``a * a / (l * r)``, rounded down and computed
    without overflow.

    A null ``lang`` becomes ``und`` and a null text is treated as empty. Texts are never truncated,
    and duplicate rows are all counted. Other columns are ignored, and empty input gives empty
    output.
    """
    lang = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED))
    texts = documents.select(lang.alias("lang"), sanitize_text().alias("text"))
    return materialize_result(partial(_score_candidates, texts, rules), "collocations")


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return each language's top ``k`` with their ``rank``, by score, count, then phrase bytes.

    Takes the top ``k`` per hash bucket and merges ``MERGE_FAN_IN`` buckets at a time, so no task
    sorts a whole language.
    """
    order = [desc("score"), desc("a"), "phrase"]
    candidates = collocations
    num_buckets = settings.task_count(collocations.sparkSession)
    while num_buckets > 1:
        bucketed = candidates.withColumn(
            "lane", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        candidates = top_per_group(bucketed, ["lang", "lane"], order, k)
        num_buckets = num_buckets // MERGE_FAN_IN
    rank = col("rank_no").cast("long").alias("rank")
    value_columns = collocations.drop("lang").columns
    return top_per_group(candidates, ["lang"], order, k).select(
        "lang", rank, *value_columns
    )


def split_score(
    phrase_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Score a split using 38-digit decimals, which fit the products of counts up to 10^16."""
    phrase_count, left_count, right_count = (
        count.cast("decimal(19, 0)")
        for count in (phrase_count, left_count, right_count)
    )
    return call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, left_count * right_count
    )


def _score_candidates(texts: DataFrame, rules: CollocationConfig) -> DataFrame:
    words, *phrases_by_length = _count_phrases(texts, rules)
    pruned_dfs = [
        _drop_subsumed_phrases(*pair, rules)
        for pair in zip(phrases_by_length, phrases_by_length[1:])
    ]

    def build_split(left_count: Column, index: Column) -> Column:
        right_count = get("rights", index)
        score = split_score(col("a"), left_count, right_count)
        return struct(
            score.alias("score"),
            index.alias("at"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    word_totals = materialize(
        words.groupBy("lang").agg(F.sum("a").alias("n")), "word-totals"
    )
    return (
        reduce(DataFrame.unionByName, pruned_dfs, phrases_by_length[-1])
        .withColumn("cut", array_min(transform("lefts", build_split)))
        .join(word_totals, "lang")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _count_phrases(texts: DataFrame, rules: CollocationConfig) -> list[DataFrame]:
    """Return one DataFrame per phrase length: all words first, then the frequent phrases.

    Rows have the id ``number``, ``lang``, ``phrase``, the count ``a``, and the counts of the two
    parts at each split in ``lefts`` and ``rights``. Only the latest relation is kept on disk.
    """
    scratch = RollingScratch()
    is_frequent = col("a") >= rules.min_count
    with scratch.step():
        relation = occurrences.build_word_occurrences(texts)
    groups = occurrences.read_groups(relation, occurrences.WORD_KEY_SCHEMA)
    key_columns = ["lang", "phrase"]
    empty_splits = dict.fromkeys(["lefts", "rights"], array().cast("array<long>"))
    phrases_by_length = [
        _numbered(_sum_counts(groups, key_columns)).withColumns(empty_splits)
    ]
    while len(phrases_by_length) < rules.max_words:
        shorter_phrases = phrases_by_length[-1].filter(is_frequent)
        frequent_groups = groups.join(
            shorter_phrases.select(*key_columns, "number").hint("shuffle_hash"),
            key_columns,
        )
        with scratch.step():
            relation = occurrences.extend_phrases(relation, frequent_groups)
        groups = occurrences.read_groups(relation, occurrences.EXTENSION_KEY_SCHEMA)
        key_columns = ["head", "tail"]
        phrases_by_length.append(
            _numbered(
                _resolve_phrases(
                    _sum_counts(groups, key_columns).filter(is_frequent),
                    shorter_phrases,
                )
            )
        )
    return phrases_by_length


def _sum_counts(groups: DataFrame, key_columns: list[str]) -> DataFrame:
    return groups.groupBy(*key_columns).agg(F.sum("count").alias("a"))


def _numbered(phrases: DataFrame) -> DataFrame:
    return materialize(
        phrases.withColumn("number", monotonically_increasing_id()), "phrases"
    )


def _resolve_phrases(extensions: DataFrame, shorter_phrases: DataFrame) -> DataFrame:
    """Derive each phrase's text and split counts by joining on its ``head`` and ``tail``.

    The head and tail overlap in all but one word.
    """
    attributes = struct("lang", "phrase", "a", "lefts", "rights")
    for side in ("head", "tail"):
        lookup = shorter_phrases.select(
            col("number").alias(side), attributes.alias(f"of_{side}")
        )
        extensions = extensions.join(disable_broadcast(lookup), side)
    last_word = substring_index("of_tail.phrase", " ", -1)
    return extensions.select(
        "head",
        "tail",
        "of_head.lang",
        concat_ws(" ", "of_head.phrase", last_word).alias("phrase"),
        "a",
        array_append("of_head.lefts", col("of_head.a")).alias("lefts"),
        array_prepend("of_tail.rights", col("of_tail.a")).alias("rights"),
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, rules: CollocationConfig
) -> DataFrame:
    """Drop phrases for which one longer phrase reaches ``absorbed_percent`` of their count.

    No phrase is more frequent than its subphrases, so checking phrases one word longer is enough.
    """
    subphrases = longer_phrases.select(
        explode(array("head", "tail")).alias("number"), "a"
    )
    max_longer_counts = disable_broadcast(
        subphrases.groupBy("number").agg(F.max("a").alias("around"))
    )
    not_subsumed = expr(
        f"around IS NULL OR 100 * around < {rules.absorbed_percent} * a"
    )
    return (
        phrases.join(max_longer_counts, "number", "left")
        .filter(not_subsumed)
        .drop("around")
    )
