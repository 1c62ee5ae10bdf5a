"""Token ids as raw binary shards, with a minimal perfect hash index from ``doc_id`` to its tokens.

Each store version contains these files (binary data is little-endian):

- ``N.ids``: shard N's concatenated token ids. Shards and documents are sorted by ``doc_id``.
- ``N.keys``: shard N's document ids as 64-bit integers, used to list the store.
- ``P.index``: index partition P's pilot table, followed by one ``SLOT_DTYPE`` record per key.
- ``manifest.json``: the token id dtype and the size of every shard and index partition.

Locating a document takes one pilot read and one slot read, regardless of store size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from shortlist import settings, workers
from shortlist.kernels.arrays import from_ragged, positions_in_list, list_offsets
from shortlist.llm import perfect_hash
from shortlist.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    slice_by_budget,
    materialize,
    to_utf8_bytes,
)
from shortlist.llm.tokenizing import BatchEncoder, batch_encoder
from shortlist.llm.vocabulary import broadcast_vocabulary
from shortlist.sources import files, scratch, versions

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<i4"), ("shard", "<i4")]
)
LOCATION_COLUMNS = ("shard", "offset", "length")
LOCATION_SCHEMA = "doc_id long, shard int, offset long, length int"
TEXT_BYTES_PER_BATCH = 2 * 2**20
TOKEN_IDS_PER_BATCH = 2**20
TEXT_BYTES_PER_SHARD = 256 * 2**20


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and publish the shards and their index to ``folder``.

    By default a shard covers about 256 MiB of text, or less if that improves parallelism. Executors
    write through pyarrow, so the folder must be on a shared file system that pyarrow supports.
    Files are renamed into place only once complete and task retries write identical bytes, so
    executor loss is safe.

    A null or empty text encodes to just ``end_id``, and long texts are not truncated. Null and
    duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input
    produces an empty store.
    """
    spark, shards = documents.sparkSession, shards or _shard_count(documents)
    with scratch.scratch_scope(), versions.publish(spark, folder) as path:
        vocab_broadcast = broadcast_vocabulary(spark, tokenizer_path)
        max_token_id = max(
            BatchEncoder(Path(tokenizer_path).read_bytes()).largest_id, end_id
        )
        pending_store = TokenStore(
            files.make_folder(spark, path), "<u2" if max_token_id < 2**16 else "<u4"
        )

        def write_shard(batches: workers.Batches) -> workers.Batches:
            return _write_shard(
                pending_store, batch_encoder(vocab_broadcast.value), end_id, batches
            )

        texts = deduplicate_by_id(select_id_and_text(documents))
        sorted_texts = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        locations = materialize(
            workers.map_partitions(sorted_texts, write_shard, LOCATION_SCHEMA),
            "locations",
        )
        token_counts = dict(locations.groupBy("shard").sum("length").collect())

        num_parts = settings.block_count(spark, locations.count())
        index_stats = workers.map_partitions(
            _repartition_by_index_part(locations, num_parts),
            partial(_write_index, pending_store),
            "part int, keys long",
        )
        key_counts = dict(index_stats.collect())
        store = replace(
            pending_store,
            shard_tokens=[token_counts.get(shard, 0) for shard in range(shards)],
            part_keys=[key_counts.get(part, 0) for part in range(num_parts)],
        )
        manifest = {
            name: value for name, value in asdict(store).items() if name != "uri"
        }
        files.write_json(spark, f"{path}/manifest.json", manifest)
    return store


@dataclass(frozen=True)
class TokenStore:
    uri: str
    id_type: str
    shard_tokens: Sequence[int] = ()
    part_keys: Sequence[int] = ()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        path = versions.current_path(spark, folder)
        manifest = files.read_json(spark, f"{path}/manifest.json")
        return cls(files.make_folder(spark, path), **manifest)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Uses three small reads and no Spark."""
        key = np.array([doc_id], np.int64)
        part = perfect_hash.compute_partitions(key, len(self.part_keys))[0]
        size = self.part_keys[part]
        if not size:
            return None
        with self._reading(f"{part}.index") as index_file:
            pilot = _read_array(
                index_file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_buckets(key, size)[0],
                1,
            )
            slot_index = perfect_hash.compute_slots(key, pilot, size)[0]
            slot = _read_array(
                index_file, SLOT_DTYPE, slot_index, 1, _pilot_table_bytes(size)
            )[0]
        if slot["fingerprint"] != perfect_hash.compute_fingerprints(key)[0]:
            return None
        with self._reading(f"{slot['shard']}.ids") as ids_file:
            return _read_array(
                ids_file, np.dtype(self.id_type), slot["offset"], slot["length"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""

        def read_shard_keys(batches: workers.Batches) -> workers.Batches:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                if self.shard_tokens[shard]:
                    with self._reading(f"{shard}.keys") as keys_file:
                        while chunk := keys_file.read(8 * TOKEN_IDS_PER_BATCH):
                            yield pa.record_batch(
                                {"doc_id": np.frombuffer(chunk, "<i8")}
                            )

        return workers.map_partitions(
            spark.range(len(self.shard_tokens)), read_shard_keys, "doc_id long"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for each row of ``keys`` found in the store.

        ``start`` is the document's global token offset. Only keys and offsets are shuffled.
        """
        keys = keys.select(col("doc_id").cast("long")).dropna()
        locations = workers.map_partitions(
            _repartition_by_index_part(keys, len(self.part_keys)),
            self._locate,
            LOCATION_SCHEMA,
        )
        by_shard = locations.repartitionById(len(self.shard_tokens), "shard")
        sorted_locations = by_shard.sortWithinPartitions("offset")
        return workers.map_partitions(
            sorted_locations,
            self._read_payloads,
            "doc_id long, start long, ids array<int>",
        )

    def _locate(self, batches: workers.Batches) -> workers.Batches:
        load_index = lru_cache(maxsize=1)(self._load_index)
        for batch in filter(len, batches):
            pilots, slots = load_index(batch["part"][0].as_py())
            keys = batch["doc_id"].to_numpy()
            size = len(slots)
            if size:
                key_pilots = pilots[perfect_hash.compute_buckets(keys, size)]
                key_slots = slots[perfect_hash.compute_slots(keys, key_pilots, size)]
                is_stored = key_slots[
                    "fingerprint"
                ] == perfect_hash.compute_fingerprints(keys)
                locations = {
                    name: key_slots[name][is_stored] for name in LOCATION_COLUMNS
                }
                yield pa.record_batch({"doc_id": keys[is_stored], **locations})

    def _load_index(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        if not (size := self.part_keys[part]):
            return np.empty(0, perfect_hash.PILOT_DTYPE), np.empty(0, SLOT_DTYPE)
        with self._reading(f"{part}.index") as index_file:
            pilots = _read_array(
                index_file, perfect_hash.PILOT_DTYPE, 0, perfect_hash.bucket_count(size)
            )
            return pilots, _read_array(
                index_file, SLOT_DTYPE, 0, size, _pilot_table_bytes(size)
            )

    def _read_payloads(self, batches: workers.Batches) -> workers.Batches:
        """Read token ids, coalescing nearby documents in a shard into a single read."""
        for batch in filter(len, batches):
            shard = batch["shard"][0].as_py()
            shard_start = sum(self.shard_tokens[:shard])
            offsets = batch["offset"].to_numpy()
            lengths = batch["length"].to_numpy()
            read_sizes = np.maximum(np.diff(offsets, append=offsets[-1]), lengths)
            with self._reading(f"{shard}.ids") as ids_file:
                for chunk in slice_by_budget(read_sizes, TOKEN_IDS_PER_BATCH):
                    read_start, counts = offsets[chunk.start], lengths[chunk]
                    read_length = offsets[chunk.stop - 1] + counts[-1] - read_start
                    ids = _read_array(
                        ids_file, np.dtype(self.id_type), read_start, read_length
                    )
                    ids = ids[
                        np.repeat(offsets[chunk] - read_start, counts)
                        + positions_in_list(counts)
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "start": shard_start + offsets[chunk],
                            "ids": from_ragged(counts, ids.astype(np.int32)),
                        }
                    )

    def _reading(self, name: str) -> pa.NativeFile:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{folder}/{name}")


def _shard_count(documents: DataFrame) -> int:
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        settings.task_count(documents.sparkSession),
        -(-total_bytes // TEXT_BYTES_PER_SHARD),
    )


def _write_shard(
    target: TokenStore, encoder: BatchEncoder, end_id: int, batches: workers.Batches
) -> workers.Batches:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _atomic_output_stream(
        target, f"{shard}.ids"
    ) as ids_file, _atomic_output_stream(target, f"{shard}.keys") as keys_file:
        for batch in batches:
            for chunk in slice_by_budget(
                pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_BATCH
            ):
                lengths, ids = encoder.encode(to_utf8_bytes(batch["text"][chunk]))
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                ids_file.write(ids.astype(target.id_type))
                keys_file.write(batch["doc_id"][chunk].to_numpy().astype("<i8"))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "shard": np.full(len(lengths), shard, np.int32),
                        "offset": tokens_written + list_offsets(lengths),
                        "length": lengths.astype(np.int32),
                    }
                )
                tokens_written += len(ids)


def _write_index(target: TokenStore, batches: workers.Batches) -> workers.Batches:
    if not (batches := list(filter(len, batches))):
        return
    locations = pa.concat_batches(batches)
    part = TaskContext.get().partitionId()
    keys = locations["doc_id"].to_numpy()
    size = len(locations)
    pilots = perfect_hash.find_pilots(keys)
    slots = np.zeros(size, SLOT_DTYPE)
    slot_indices = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, size)], size
    )
    slots["fingerprint"][slot_indices] = perfect_hash.compute_fingerprints(keys)
    for name in LOCATION_COLUMNS:
        slots[name][slot_indices] = locations[name].to_numpy()
    with _atomic_output_stream(target, f"{part}.index") as index_file:
        index_file.write(pilots.tobytes() + slots.tobytes())
    yield pa.record_batch({"part": pa.array([part], pa.int32()), "keys": [size]})


def _repartition_by_index_part(rows: DataFrame, num_parts: int) -> DataFrame:
    """Repartition rows so that each Spark partition id matches its keys' index partition."""

    def add_part_column(batch: pa.RecordBatch) -> pa.RecordBatch:
        part = perfect_hash.compute_partitions(batch["doc_id"].to_numpy(), num_parts)
        return batch.append_column("part", pa.array(part))

    rows_with_part = workers.map_batches(
        rows, add_part_column, f"{rows.schema.toDDL()}, part int"
    )
    return rows_with_part.repartitionById(num_parts, "part")


@contextmanager
def _atomic_output_stream(target: TokenStore, name: str) -> Iterator[pa.NativeFile]:
    filesystem, folder = fs.FileSystem.from_uri(target.uri)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _pilot_table_bytes(size: int) -> int:
    return perfect_hash.bucket_count(size) * perfect_hash.PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, kind: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    content = file.read_at(
        int(count) * kind.itemsize, byte_offset + int(start) * kind.itemsize
    )
    return np.frombuffer(content, kind, int(count))
