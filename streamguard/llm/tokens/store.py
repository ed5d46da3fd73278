"""Storage for a corpus as a single sequence of token ids, sharded into files of directly addressable codes.

A shard file starts with 8 magic bytes, followed by the document count, document ids and token offsets as
little-endian 64-bit integers, and then the tokens as encoded by `codes.py`. The `manifest` Parquet table next to the
shards records each shard's global offset. It is written last, so a store without a manifest is incomplete.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    octet_length,
    sequence,
    shiftright,
)

from streamguard.cluster import checkpoint
from streamguard.llm.arrays import lengths_to_offsets, slice_by_weight, to_binary
from streamguard.llm.files import create_directory, open_file, publishing
from streamguard.llm.tokens import codes
from streamguard.llm.tokens.encoder import Encoder
from streamguard.llm.words import limit_arrow_batch_size, split_text_batches
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.ordered import running_aggregate
from streamguard.sinks.folders import AtomicFolder

_MAGIC = b"TOKDAC01"

# Target text size per task, large enough for most words to hit the encoder's cache. Tasks encode it in chunks.
_TASK_BYTES = 256 << 20
_CHUNK_BYTES = 5 << 20
_READ_TOKENS = 1 << 19
_CELL_BITS = 22


class TokenStore:
    """A tokenized corpus stored as shard files in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = AtomicFolder(spark, folder).qualified()

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> "TokenStore":
        """Tokenize each row's `text`, append `end_id`, and write the ids to a new `folder` in `doc_id` order.

        A shard rolls over soon after reaching `shard_tokens`; documents are never split. Rows with duplicate ids are
        all kept, sorted by text, because data mixes repeat documents intentionally. Rows with a null id are dropped.
        Null or empty text produces only the end id, and empty input produces a store with no shards.
        """
        spark = docs.sparkSession
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        folder = create_directory(spark, folder)
        text_col = coalesce(col("text").cast("string"), lit("")).alias("text")
        valid_df = docs.select(col("doc_id").cast("bigint"), text_col).filter(
            isnotnull("doc_id")
        )
        total_bytes = valid_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_partitions = max(
            total_bytes // _TASK_BYTES + 1, spark.sparkContext.defaultParallelism
        )
        sorted_df = valid_df.repartitionByRange(
            num_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")

        write_shards = partial(_write_shards, folder, definition, end_id, shard_tokens)
        with limit_arrow_batch_size(spark):
            shards_df = checkpoint(
                sorted_df.mapInArrow(
                    write_shards,
                    "task int, file string, documents bigint, tokens bigint",
                )
            )
        offsets_df = running_aggregate(
            shards_df.withColumn("end", col("tokens")),
            [],
            "end",
            F.sum,
            col("task"),
            "file",
        )
        manifest_df = offsets_df.select(
            "file", (col("end") - col("tokens")).alias("start"), "tokens", "documents"
        )
        AtomicFolder(spark, folder).publish("manifest", manifest_df.hint("rebalance"))
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return each shard's `file`, global `start` offset, and counts of `tokens` and `documents`."""
        return self._spark.read.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens`, and token `ids` as little-endian uint32 values."""
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        shards_df = self.manifest().select("file", "start").repartition(num_partitions)
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return shards_df.mapInArrow(partial(_read_documents, self._folder), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token` at each distinct in-range `position`, reading only a few bytes per lookup."""
        last_position = col("start") + col("tokens") - 1
        bin_col = explode(
            sequence(
                shiftright("start", _CELL_BITS), shiftright(last_position, _CELL_BITS)
            )
        )
        shard_bins_df = materialize(self.manifest().withColumn("cell", bin_col))
        requested_df = positions.select(col("position").cast("bigint")).distinct()
        binned_df = requested_df.withColumn("cell", shiftright("position", _CELL_BITS))
        matched_df = lookup_join(
            binned_df,
            shard_bins_df,
            "cell",
            also=[col("position").between(col("start"), last_position)],
        )
        read_tokens = partial(_read_tokens, self._folder)
        return matched_df.groupBy("file").applyInArrow(
            lambda table: read_tokens(table), "position bigint, token bigint"
        )


class Shard:
    """Reader for a single open shard file. Training loops can also use it without Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = file.read_at(16, 0)
        if header[:8] != _MAGIC:
            raise ValueError("not a token shard")
        num_docs = int.from_bytes(header[8:], "little")
        index = np.frombuffer(file.read_at(16 * num_docs + 8, 16), "<i8")
        self.doc_ids = index[:num_docs]
        self.bounds = index[num_docs:]
        self.tokens = codes.CodeReader(file.read_at, 16 + index.nbytes)


def _write_shards(
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for shard_index, encoded_chunks in enumerate(
        _encode_shards(definition, end_id, shard_tokens, batches)
    ):
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*encoded_chunks))
        encoded_chunks.clear()
        filename = f"part-{partition_id:07d}-{shard_index:05d}.dac"
        with publishing(f"{folder}/{filename}") as file:
            file.write(
                _MAGIC
                + np.concatenate([[len(doc_ids)], doc_ids, lengths_to_offsets(lengths)])
                .astype("<i8")
                .tobytes()
            )
            file.writelines(codes.encode(token_ids))
        summary = {
            "task": np.int32([partition_id]),
            "file": [filename],
            "documents": [len(doc_ids)],
            "tokens": [len(token_ids)],
        }
        yield pa.record_batch(summary)


def _encode_shards(
    definition: str, end_id: int, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Yield one list per shard, with a (document ids, token counts, token ids) tuple for each chunk."""
    encoder, encoded_chunks = None, []
    for chunk in split_text_batches(batches, min(_CHUNK_BYTES, 2 * shard_tokens)):
        encoder = encoder or Encoder(definition)
        token_ids, offsets = encoder(chunk["text"])
        encoded_chunks.append(
            (
                chunk["doc_id"].to_numpy().copy(),
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id),
            )
        )
        if sum(len(encoded[2]) for encoded in encoded_chunks) >= shard_tokens:
            yield encoded_chunks
            encoded_chunks = []
    if encoded_chunks:
        yield encoded_chunks


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            shard = Shard(file)
            lengths = np.diff(shard.bounds)
            for doc_slice in slice_by_weight(lengths, _READ_TOKENS):
                token_ids = shard.tokens.read(
                    int(shard.bounds[doc_slice.start]),
                    int(shard.bounds[doc_slice.stop]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": shard.bounds[doc_slice] + entry["start"],
                        "n_tokens": lengths[doc_slice],
                        "ids": to_binary(
                            token_ids.astype("<u4", copy=False),
                            lengths_to_offsets(lengths[doc_slice]),
                        ),
                    }
                )


def _read_tokens(folder: str, wanted: pa.Table) -> pa.Table:
    local_offsets = (
        wanted["position"].to_numpy() - wanted["start"].to_numpy()
    ).tolist()
    with open_file(f"{folder}/{wanted['file'][0].as_py()}") as file:
        reader = Shard(file).tokens
        token_ids = [
            int(reader.read(offset, offset + 1)[0]) for offset in local_offsets
        ]
    return pa.table({"position": wanted["position"], "token": token_ids})
