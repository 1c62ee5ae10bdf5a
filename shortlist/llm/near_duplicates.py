"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shortlist.llm import similarity
from shortlist.llm.documents import (
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
    materialize,
    to_utf8_bytes,
    exclude_documents,
)
from shortlist.llm.minhash import (
    ShingleSets,
    SignatureBuckets,
    distance_tail_probability,
    to_binary,
)

SKETCH_SCHEMA = f"{similarity.SET_STATS_SCHEMA}, signature binary"
MAX_SIGNATURE_LENGTH = 128


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``chunks`` * ``width`` MinHash values, each ``bits`` bits long.

    If two signatures differ in at most ``max_distance`` positions, then by the pigeonhole principle
    some chunk has at most ``errors`` mismatches. Each chunk is therefore indexed once per
    combination of ``errors`` ignored positions, which guarantees that such a pair shares a key.
    """

    chunks: int
    width: int
    errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0 and 0 <= self.errors < self.width and 1 <= self.bits <= 16
        ):
            raise ValueError(
                f"need chunks, fewer errors than their width, and 1 to 16 bits: {self}"
            )

    @classmethod
    def for_similarity(
        cls, threshold: float, max_false_negative_rate: float = 5e-5
    ) -> HammingIndex:
        """Return the index with the widest chunks that meets the false negative rate at ``threshold``."""
        for width in range(8, 1, -1):
            for chunks in range(1, MAX_SIGNATURE_LENGTH // width + 1):
                index = cls(chunks, width)
                if (
                    distance_tail_probability(
                        index.max_distance, index.length, threshold
                    )
                    <= max_false_negative_rate
                ):
                    return index
        raise ValueError(f"a similarity of {threshold} is too low to index")

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def masks(self) -> np.ndarray:
        """Return the positions that must match, for each chunk and combination of ignored positions."""
        chunks = np.arange(self.length).reshape(self.chunks, self.width).tolist()
        required_matches = self.width - self.errors
        return np.array(
            [
                positions
                for chunk in chunks
                for positions in combinations(chunk, required_matches)
            ]
        )


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their word shingle sets, with A-Z lower-cased,
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. Every link is verified on the full sets. The false negative
    rate is below 1 in 20,000 at the threshold, and far lower for more similar pairs.

    A text shorter than a shingle forms a single shingle. A null or wordless text has no shingles
    and is never linked. Texts are never truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(
        deduplicate_by_id(select_id_and_text(documents)),
        shingle_words,
        threshold,
        index,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that ``near_duplicate_classes`` keeps, with all their columns."""
    documents = deduplicate_by_id(documents)
    compute_components = partial(
        _assign_components,
        select_id_and_text(documents),
        shingle_words,
        threshold,
        None,
    )
    return exclude_documents(documents, lambda: compute_components().filter("NOT kept"))


def _assign_components(
    texts: DataFrame, shingle_words: int, threshold: float, index: HammingIndex | None
) -> DataFrame:
    index = index or HammingIndex.for_similarity(threshold)
    sketches = materialize(
        map_text_batches(
            texts, partial(_compute_sketches, shingle_words, index), SKETCH_SCHEMA
        ),
        "sketches",
    )
    distinct_sets = similarity.distinct_sets(sketches)
    buckets = SignatureBuckets(index.masks(), index.max_distance)
    candidates = similarity.with_texts(
        similarity.find_minhash_candidates(distinct_sets, buckets), texts
    )
    clusters = similarity.find_verified_clusters(candidates, shingle_words, threshold)
    return similarity.with_component_ids(sketches, distinct_sets, clusters).selectExpr(
        "doc_id", "n_shingles", "component_id", "component_id = doc_id AS kept"
    )


def _compute_sketches(
    shingle_words: int, index: HammingIndex, batch: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of_texts(to_utf8_bytes(batch["text"]), shingle_words)
    signatures = to_binary(shingle_sets.signatures(index.length, index.bits))
    return pa.record_batch(
        similarity.compute_set_stats(batch, shingle_sets) | {"signature": signatures}
    )
