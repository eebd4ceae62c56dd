"""Pack tokenised documents into training sequences by first-fit decreasing, in independent random groups."""

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    rebatch,
)
from tillroll.llm.documents import BATCH_BYTES, prepare_for_python_udf, text_or_empty
from tillroll.llm.tokenizer import TextTokenizer

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 4096
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"
_PACKING_ORDER = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
    ("ids_crc32", "ascending"),
]
# A rough estimate, used to choose the number of groups before tokenisation.
_BYTES_PER_TOKEN = 4


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum free capacity in its subtree."""

    def __init__(self, bins: int, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the first bin that fits it, in O(log n) time. Return the bin index and offset within it."""
        free, node = self.free, 1
        if size > free[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self.leaves:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self.leaves, self.capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Run first-fit bin packing in input order and return each item's bin index and offset."""
    tree = CapacityTree(len(sizes), capacity)
    return [tree.place(size) for size in sizes]


def pack_documents(
    docs_df: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Split each document's token ids, including `end_id`, into pieces and pack them into sequences up to `capacity`.

    Only documents longer than a sequence are split. A seeded hash assigns the pieces to groups of about
    `group_pieces`, and each group is packed independently, so the result does not depend on partitioning.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`
    (unique per sequence, not consecutive), `offset` in the sequence and the packed `ids`. If `keep_ids` is false,
    token ids are dropped before the shuffle.

    A null or empty text yields a single-token piece. Every row is packed, even with a null or duplicate `doc_id`.
    Ties in length are broken by `doc_id` and `start`. Empty input yields no pieces, and other columns are ignored.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    expected_pieces = 1 + F.floor(
        F.octet_length(text_or_empty()) / (capacity * _BYTES_PER_TOKEN)
    )
    num_groups = math.ceil(
        (texts_df.agg(F.sum(expected_pieces)).first()[0] or 1) / group_pieces
    )
    schema = _PIECE_SCHEMA if keep_ids else _PIECE_SCHEMA.removesuffix(", ids binary")
    pieces_df = prepare_for_python_udf(texts_df).mapInArrow(
        partial(_split_into_pieces, tokenizer, end_id, capacity, keep_ids), schema
    )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bins_used = 0
        # A heavily skewed group, such as one with many duplicate rows, is packed in several batches.
        for table in rebatch(batches, _BYTES_PER_TOKEN * group_pieces):
            table = table.drop_columns("group").sort_by(_PACKING_ORDER)
            bins, offsets = np.array(first_fit(table["length"].to_pylist(), capacity)).T
            sequence_ids = (bins_used + bins) * num_groups + key[0].as_py()
            bins_used += bins.max() + 1
            packed_table = table.append_column(
                "sequence_id", [sequence_ids]
            ).append_column("offset", [offsets])
            yield from packed_table.to_batches()

    bucketed_df = pieces_df.withColumn(
        "group",
        F.pmod(
            F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32"), F.lit(num_groups)
        ),
    )
    packed_df = bucketed_df.groupBy("group").applyInArrow(
        pack_group, f"{schema}, sequence_id bigint, offset bigint"
    )
    return packed_df.select(
        *packed_df.drop("ids").columns, *(["ids"] if keep_ids else [])
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each sequence's packed `ids`, padded to `capacity`, with `doc_ids` and `lengths` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.call_function(
        "rpad", ids, F.lit(4 * capacity), F.lit(pad_id.to_bytes(4, "little"))
    )
    boundary_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias(
        "lengths"
    )
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), *boundary_cols)


def _split_into_pieces(
    tokenizer: TextTokenizer,
    end_id: int,
    capacity: int,
    keep_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(flatten_bytes(batch["text"])[1], BATCH_BYTES):
            ids, doc_offsets = tokenizer.encode_documents(
                batch["text"][row_slice], end_id
            )
            doc_tokens = np.diff(doc_offsets)
            first_piece_indices = lengths_to_offsets(-(-doc_tokens // capacity))
            doc_indices = offsets_to_row_indices(first_piece_indices)
            starts = (
                np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
            ) * capacity
            offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
            columns = {
                "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                "start": starts,
                "length": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])
                ],
                "doc_tokens": doc_tokens[doc_indices],
            }
            if keep_ids:
                columns["ids"] = to_binary_array(ids, offsets).cast(pa.binary())
            yield pa.record_batch(columns)
