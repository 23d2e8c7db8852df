"""Write and read pre-shuffled binary shards of token ids for training.

Documents are tokenized and concatenated in `doc_id` order, each followed by an end-of-document
(EOD) token. The stream is split into fixed-length sequences, and a keyed permutation assigns each
sequence a slot, its position in training order. A shard stores a contiguous range of slots as a
headerless file of little-endian ids. A trainer reads the shards sequentially and can resume from
any slot with a single seek.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from chalkline.llm.bpe import Tokenizer
from chalkline.llm.columns import utf8
from chalkline.llm.feistel import Permutation
from chalkline.llm.runtime import prepare_workers, releasing_shuffles
from chalkline.llm.texts import (
    as_bytes,
    split_at_offsets,
    flatten,
    concat_ranges,
    batch_slices,
)
from chalkline.sources import files

_MANIFEST = "manifest.json"
_CHUNK_TOKENS = 2048
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, saved alongside them as the manifest."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.sequences, self.key)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in `shard`."""
        first_slot = shard * self.shard_sequences
        return range(first_slot, min(first_slot + self.shard_sequences, self.sequences))


class ShardSet:
    """Completed shards on a pyarrow-supported filesystem, readable without a Spark session."""

    def __init__(self, folder: str):
        self.folder = folder
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_stream(f"{path}/{_MANIFEST}") as manifest:
            self.layout = ShardLayout(**json.load(manifest))

    def read(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield sequences starting at `first_slot` as 2D arrays of a few MB, one per row."""
        layout = self.layout
        file_system, path = _resolve_filesystem(self.folder)
        end = layout.sequences if end_slot is None else min(end_slot, layout.sequences)
        for shard in range(
            first_slot // layout.shard_sequences, -(-end // layout.shard_sequences)
        ):
            shard_slots = layout.slots(shard)
            read_slots = range(
                max(first_slot, shard_slots.start), min(end, shard_slots.stop)
            )
            with file_system.open_input_file(f"{path}/{_shard_name(shard)}") as file:
                for batch in batch_slices(
                    len(read_slots), max(1, _READ_BYTES // layout.stride)
                ):
                    file.seek(
                        (read_slots[batch].start - shard_slots.start) * layout.stride
                    )
                    data = file.read(len(read_slots[batch]) * layout.stride)
                    yield np.frombuffer(data, layout.id_type).reshape(
                        len(read_slots[batch]), -1
                    )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Read the shards into a DataFrame with one row per sequence.

        The columns are `slot`, `shard`, `byte_offset`, `sequence` (index in the token stream),
        `n_tokens` (excluding padding) and `ids` (raw bytes).
        """
        prepare_workers(spark)
        schema = "slot long, shard long, byte_offset long, sequence long, n_tokens long, ids binary"

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    yield from self._describe(shard)

        num_shards = self.layout.shards
        return spark.range(0, num_shards, 1, max(num_shards, 1)).mapInArrow(
            read_shards, schema
        )

    def _describe(self, shard: int) -> Iterator[pa.RecordBatch]:
        layout = self.layout
        shard_slots = self.layout.slots(shard)
        rows_read = 0
        for rows in self.read(shard_slots.start, shard_slots.stop):
            row_indices = rows_read + np.arange(len(rows))
            sequence_indices = layout.order.backward(shard_slots.start + row_indices)
            remaining_tokens = layout.tokens - sequence_indices * layout.sequence_length
            columns = {
                "slot": shard_slots.start + row_indices,
                "shard": np.full(len(rows), shard),
                "byte_offset": row_indices * layout.stride,
                "sequence": sequence_indices,
                "n_tokens": np.minimum(remaining_tokens, layout.sequence_length),
                "ids": split_at_offsets(
                    rows, layout.stride * np.arange(len(rows) + 1)
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)
            rows_read += len(rows)


def write_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 4,
) -> ShardSet:
    """Tokenize the documents and write them as shards to a new `folder`, shuffled by `key`.

    The output bytes depend only on the rows and the arguments, not on partitioning or retries.
    Shards are written in `waves`, so shuffle files hold only one wave's tokens at a time. The
    manifest is written last and marks the output as complete.

    A null or empty text produces only an EOD token, and a long text can span multiple sequences.
    The last sequence is padded with EOD tokens. Rows with a null `doc_id` sort first, rows sharing
    a `doc_id` are ordered by text hash, and duplicate rows are kept. Other columns are ignored.
    Empty input produces a manifest and no shards.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(
            f"Shards are written to a new folder, but {folder} exists."
        )
    files.make_folder(spark, folder)
    id_type = "<u2" if tokenizer.size < 1 << 16 else "<u4"

    with files.working_folder(spark, "token-stream") as temp_dir, releasing_shuffles(
        spark
    ):
        _build_token_stream(documents, tokenizer, id_type).write.parquet(
            f"{temp_dir}/chunks", compression="zstd"
        )
        chunks_df = spark.read.parquet(f"{temp_dir}/chunks")
        sizes = dict(chunks_df.groupBy("part").agg(F.max("end")).collect())
        partition_ids = range(max(sizes, default=-1) + 1)
        *offsets, num_tokens = accumulate(
            (sizes.get(i, 0) for i in partition_ids), initial=0
        )
        layout = ShardLayout(
            num_tokens, sequence_length, shard_sequences, id_type, tokenizer.size, key
        )
        for wave in batch_slices(
            layout.shards, max(1, math.ceil(layout.shards / waves))
        ):
            _write_wave(chunks_df, np.array(offsets), layout, folder, wave)

    _write_file_atomically(
        folder, _MANIFEST, json.dumps(asdict(layout), indent=2).encode()
    )
    return ShardSet(folder)


def _build_token_stream(
    documents: DataFrame, tokenizer: Tokenizer, id_type: str
) -> DataFrame:
    """Tokenize into chunks: `part` (partition id), `end` (offset in the partition) and `ids`."""
    codec, end_id = tokenizer.codec, tokenizer.size

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            token_lists = codec.value.encode(batch["text"])
            ids = token_lists.values.to_numpy().astype(id_type)
            ids = np.insert(ids, token_lists.offsets.to_numpy()[1:], end_id)
            bounds = np.append(np.arange(0, len(ids), _CHUNK_TOKENS), len(ids))
            chunks = split_at_offsets(ids, bounds * ids.itemsize).cast(pa.binary())
            yield pa.record_batch(
                {
                    "part": np.full(len(chunks), partition_id),
                    "end": offset + bounds[1:],
                    "ids": chunks,
                }
            )
            offset += len(ids)

    # The order of duplicate rows is irrelevant, so salt the sort key with the source partition id
    # to spread heavily duplicated rows across tasks.
    source_partition = spark_partition_id().alias("origin")
    sorted_df = documents.select("doc_id", utf8("text").alias("text"), source_partition)
    sorted_df = sorted_df.orderBy("doc_id", xxhash64("text"), "origin")
    return sorted_df.mapInArrow(tokenize_partition, "part long, end long, ids binary")


def _write_wave(
    chunks_df: DataFrame,
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    folder: str,
    wave: slice,
) -> None:
    """Repartition the wave's sequence segments by shard and write one shard file per task."""
    id_bytes = np.dtype(layout.id_type).itemsize
    seq_len = layout.sequence_length

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, segments = _split_at_sequence_boundaries(
                batch, partition_offsets, layout
            )
            shards, rows = np.divmod(
                layout.order.forward(starts // seq_len), layout.shard_sequences
            )
            columns = {
                "shard": shards,
                "at": rows * seq_len + starts % seq_len,
                "ids": segments,
            }
            yield pa.record_batch(columns).filter(
                (wave.start <= shards) & (shards < wave.stop)
            )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = wave.start + TaskContext.get().partitionId()
        num_tokens = 0
        ids = np.full(len(layout.slots(shard)) * seq_len, layout.end_id, layout.id_type)
        for batch in batches:
            for offset, segment in zip(
                batch["at"].to_numpy().tolist(), as_bytes(batch["ids"])
            ):
                ids[offset : offset + len(segment) // id_bytes] = np.frombuffer(
                    segment, layout.id_type
                )
                num_tokens += len(segment) // id_bytes
        if len(ids) - num_tokens not in (0, -layout.tokens % seq_len):
            raise RuntimeError(
                f"Shard {shard} got {num_tokens} of its {len(ids)} tokens."
            )
        _write_file_atomically(folder, _shard_name(shard), ids)
        yield pa.record_batch({"tokens": [num_tokens]})

    segments_df = chunks_df.mapInArrow(assign_shards, "shard long, at long, ids binary")
    partition_id = (col("shard") - wave.start).cast("int")
    written_df = segments_df.repartitionById(
        wave.stop - wave.start, partition_id
    ).mapInArrow(write_shard, "tokens long")
    written_df.agg(F.sum("tokens")).collect()


def _split_at_sequence_boundaries(
    chunks: pa.RecordBatch, partition_offsets: np.ndarray, layout: ShardLayout
) -> tuple[np.ndarray, pa.Array]:
    """Split chunks at sequence boundaries and return the segments' stream offsets and bytes."""
    id_bytes = np.dtype(layout.id_type).itemsize
    seq_len = layout.sequence_length
    data, bounds = flatten(chunks["ids"])
    ends = partition_offsets[chunks["part"].to_numpy()] + chunks["end"].to_numpy()
    starts = ends - np.diff(bounds) // id_bytes
    counts = (ends - 1) // seq_len - starts // seq_len + 1
    chunk_idx = np.repeat(np.arange(len(chunks)), counts)
    segment_starts = np.maximum(
        concat_ranges(starts // seq_len, counts) * seq_len, starts[chunk_idx]
    )
    byte_offsets = bounds[chunk_idx] + (segment_starts - starts[chunk_idx]) * id_bytes
    return segment_starts, split_at_offsets(
        data, np.append(byte_offsets, len(data))
    ).cast(pa.binary())


def _write_file_atomically(folder: str, name: str, content: bytes | np.ndarray) -> None:
    """Write to a temp file, then rename it, so failed or retried tasks publish no partial file."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(content)
    file_system.move(temp_path, f"{path}/{name}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if "://" in folder and not folder.startswith("file:"):
        return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return LocalFileSystem(), folder.removeprefix("file:")
