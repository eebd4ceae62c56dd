"""Read and write a tokenised corpus as range-coded, checksummed blocks of token ids.

A token directory has one file per shard, range-partitioned by `doc_id`. Each row is a block of whole documents:
`shard`, `start` (the token offset within the shard), `n_ids`, `doc_ids`, their `lengths`, and `payload` (see
`range_coder` for the format). Parquet is only a container, which lets Spark commit the files on any file system and
lets readers split them by block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_row_slices,
)
from tillroll.llm.documents import BATCH_BYTES, limit_arrow_batch_size
from tillroll.llm.merges import ID_TYPE
from tillroll.llm.range_coder import decode_block, encode_block
from tillroll.llm.tokenizer import TextTokenizer

BLOCK_SCHEMA = "shard int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
MAX_IDS_PER_BLOCK = 2**21
# Payloads are large and already compressed, so flush a row group every few rows.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TextTokenizer,
    end_id: int,
    block_ids: int = MAX_IDS_PER_BLOCK,
) -> None:
    """Write each document's token ids, followed by `end_id`, to the new directory `path` in `doc_id` order.

    A block holds at most `block_ids` ids, or a single oversized document. Null or empty text yields only `end_id`.
    Null `doc_id`s sort first, and rows with a duplicate `doc_id` are all written, ordered by text hash. Empty input
    produces a directory with no blocks. Other columns are ignored. Texts are smaller than their token ids and are
    shuffled once; the ids are never shuffled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Including the source partition id lets identical rows be split across shards.
    shards = (
        rows.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    blocks = shards.mapInArrow(
        partial(_encode_shard, tokenizer, end_id, block_ids), BLOCK_SCHEMA
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(path, mode="errorifexists")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start` (global token offset) and packed `ids`.

    A corrupt block fails the read. Only the per-shard token counts are collected to the driver.
    """
    limit_arrow_batch_size(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shard_sizes = dict(sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect()))
    shard_starts = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    return blocks.mapInArrow(
        partial(_decode_blocks, shard_starts), "doc_id bigint, start bigint, ids binary"
    )


def _encode_shard(
    tokenizer: TextTokenizer,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    start = 0
    for block in _pack_blocks(_tokenize_batches(batches, tokenizer, end_id), block_ids):
        data, offsets = flatten_bytes(block["ids"])
        ids = data.view(ID_TYPE)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start": [start],
                "n_ids": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(block)], block["doc_id"].combine_chunks()
                ),
                "lengths": [np.diff(offsets) // ID_TYPE.itemsize],
                "payload": [encode_block(ids)],
            }
        )
        start += len(ids)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: TextTokenizer, end_id: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for row_slice in iter_row_slices(flatten_bytes(batch["text"])[1], BATCH_BYTES):
            ids = to_binary_array(
                *tokenizer.encode_documents(batch["text"][row_slice], end_id)
            )
            yield pa.table({"doc_id": batch["doc_id"][row_slice], "ids": ids})


def _pack_blocks(tables: Iterator[pa.Table], block_ids: int) -> Iterator[pa.Table]:
    """Greedily pack documents into blocks, preserving their order."""
    pending = []
    for table in tables:
        table = pa.concat_tables([*pending, table]).combine_chunks()
        *full_slices, last_slice = iter_row_slices(
            flatten_bytes(table["ids"])[1], block_ids * ID_TYPE.itemsize
        )
        yield from (table[row_slice] for row_slice in full_slices)
        pending = [table[last_slice]]
    yield from pending


def _decode_blocks(
    shard_starts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        offsets = lengths_to_offsets(block["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": shard_starts[block["shard"]] + block["start"] + offsets[:-1],
                "ids": to_binary_array(decode_block(block["payload"]), offsets).cast(
                    pa.binary()
                ),
            }
        )
