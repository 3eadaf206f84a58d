"""Read and write token ids as flat binary files that can be memory-mapped for training.

A folder holds shards in ascending ``doc_id`` order. Each shard has three little-endian files::

    shard-000007.tokens    token ids: uint16 if the vocabulary fits, otherwise uint32
    shard-000007.offsets   uint64: the start offset of each document, plus the final end offset
    shard-000007.ids       int64: the doc_id of each document

A Parquet table stores each shard's ``base``, the number of tokens in all earlier shards, so the
shards can be read as one sequence. ``index.json`` records that table, the tokenizer and the
end-of-document id. It is written last, atomically, and marks the folder as complete.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mensario.llm.texts import (
    unflatten_lists,
    iter_slice_bounds,
    split_at_offsets,
    iter_batch_slices,
    flatten_lists,
    whole_text,
)
from mensario.llm.words import ENCODING_SLICE_BYTES, broadcast_tokenizer
from mensario.operators.ordering import with_running_totals
from mensario.storage.files import (
    atomic_output,
    exists,
    escape_glob,
    read_blocks,
    resolve_filesystem,
    write_blocks,
)
from mensario.storage.scratch import qualify_location, save_table, stage

_INDEX_FILE = "index.json"
_SHARD_EXTENSIONS = ("tokens", "offsets", "ids")
_TOKENS_PER_BATCH = 1024**2


def write_token_files(
    docs: DataFrame, folder: str, tokenizer, *, end_id: int, shards: int | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the shards and return their metadata table.

    ``tokenizer`` is a ``Tokenizer`` or a ``PieceModel``. Documents are range-partitioned by id
    into ``shards`` partitions (chosen by Spark by default), and each task streams one shard.
    Task retries are idempotent: they write the same bytes to the same paths.

    A null or empty text produces only ``end_id``. Rows that share a ``doc_id`` are all written,
    sorted by text; rows with a null ``doc_id`` cannot be ordered and are dropped. Empty input
    produces no shards. Raises ``FileExistsError`` if the folder is already complete; output from
    an interrupted run is rewritten.
    """
    spark = docs.sparkSession
    folder = qualify_location(spark, folder)
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} can't be a token id")
    if exists(f"{folder}/{_INDEX_FILE}"):
        raise FileExistsError(f"{folder} holds token files already")
    id_bytes = 2 if max(tokenizer.size - 1, end_id) < 2**16 else 4
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            s
            for b in batches
            for s in iter_batch_slices((b["text"], b["id"]), ENCODING_SLICE_BYTES)
        )
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        num_docs = 0
        num_tokens = 0
        with ExitStack() as stack:
            token_file, offset_file, id_file = (
                stack.enter_context(
                    atomic_output(_get_shard_path(folder, shard_id, extension))
                )
                for extension in _SHARD_EXTENSIONS
            )
            offset_file.write(bytes(8))
            for texts, doc_ids in chain([first_slice], slices):
                ids, offsets = flatten_lists(tokenizer_broadcast.value.encode(texts))
                terminated_ids = np.insert(
                    ids.to_numpy().astype(f"<u{id_bytes}"), offsets[1:], end_id
                )
                token_file.write(terminated_ids)
                offset_file.write(
                    (num_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
                )
                id_file.write(doc_ids.to_numpy().astype("<i8"))
                num_docs, num_tokens = num_docs + len(texts), num_tokens + len(
                    terminated_ids
                )
        yield pa.record_batch(
            {"shard": [shard_id], "documents": [num_docs], "tokens": [num_tokens]}
        )

    input_df = docs.select(
        col("doc_id").cast("long").alias("id"), whole_text("text").alias("text")
    )
    input_df = input_df.filter("id IS NOT NULL")
    partitioned_df = (
        input_df.repartitionByRange(shards, "id")
        if shards
        else input_df.repartitionByRange("id")
    )
    shard_stats = partitioned_df.sortWithinPartitions("id", "text").mapInArrow(
        write_shard, "shard long, documents long, tokens long"
    )
    running_totals = with_running_totals(
        stage(shard_stats, "shards"), {"through": "tokens"}, ["shard"]
    )
    shard_metadata = running_totals.selectExpr(
        "shard",
        "documents",
        "tokens",
        "through - tokens AS base",
        f"{id_bytes} AS id_bytes",
    )
    table_name = f"shards-{uuid.uuid4().hex[:12]}"
    saved_metadata = save_table(shard_metadata, f"{folder}/{table_name}")
    index = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "id_bytes": id_bytes,
        "shards": table_name,
    }
    write_blocks(f"{folder}/{_INDEX_FILE}", [json.dumps(index, indent=2).encode()])
    return saved_metadata


def read_index(folder: str) -> dict:
    """Read a complete folder's ``tokenizer`` version, ``end_id``, ``id_bytes`` and ``shards`` table name."""
    if not exists(index_path := f"{folder}/{_INDEX_FILE}"):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    return json.loads(b"".join(read_blocks(index_path)))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``shard``'s metadata: ``documents``, ``tokens``, ``base`` and ``id_bytes``."""
    folder = qualify_location(spark, folder)
    return spark.read.parquet(escape_glob(f"{folder}/{read_index(folder)['shards']}"))


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    folder = qualify_location(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with TokenShard(folder, row["shard"], row["id_bytes"]) as shard:
                for doc_slice in iter_slice_bounds(
                    np.diff(shard.offsets), _TOKENS_PER_BATCH
                ):
                    offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                    ids = shard.tokens(offsets[0], offsets[-1]).astype("<i4")
                    relative_offsets = offsets - offsets[0]
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[doc_slice],
                            "start": row["base"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "token_ids": (
                                _pack_token_ids(ids, relative_offsets)
                                if packed
                                else unflatten_lists(ids, relative_offsets)
                            ),
                        }
                    )

    shards = read_shards(spark, folder)
    token_ids_type = "binary" if packed else "array<int>"
    return shards.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
    )


class TokenShard:
    """Random-access shard reader, usable without Spark. ``shard[i]`` returns the i-th document.

    Files on a mounted file system are memory-mapped; object stores are accessed with range reads.
    """

    def __init__(self, folder: str, number: int, id_bytes: int):
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._files = [
            _open_input_file(_get_shard_path(folder, number, extension))
            for extension in _SHARD_EXTENSIONS
        ]
        self._tokens, *index_files = self._files
        self.offsets, self.doc_ids = (
            np.frombuffer(file.read_buffer(file.size()), "<i8") for file in index_files
        )
        lengths_match = len(self.offsets) == len(self.doc_ids) + 1
        if not lengths_match or self.offsets[-1] * id_bytes != self._tokens.size():
            raise OSError(f"the files of shard {number} in {folder} don't fit together")

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, regardless of document boundaries."""
        self._tokens.seek(start * self._dtype.itemsize)
        buffer = self._tokens.read_buffer((end - start) * self._dtype.itemsize)
        return np.frombuffer(buffer, self._dtype)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *exc_info) -> None:
        for file in self._files:
            file.close()


def _get_shard_path(folder: str, number: int, extension: str) -> str:
    return f"{folder}/shard-{number:06d}.{extension}"


def _open_input_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return split_at_offsets(ids, offsets * ids.itemsize, pa.large_binary()).cast(
        pa.binary()
    )
