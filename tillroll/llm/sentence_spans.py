"""Deduplicate passages across the corpus by hashing sliding windows of sentences."""

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    batch_udf,
    document_key,
    prepare_for_python_udf,
    to_keyed_rows,
    unpack_rows_with_text,
)
from tillroll.storage.scratch import materialize

# A sentence ends at a newline, at . ! ? or … before whitespace, or at an ideographic stop. It includes any closing
# quotes, closing brackets and trailing whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…\n。！？](?:(?<=\n)|["'”’»)\]」]*+(?:(?=\s)|(?<=[。！？」])))\s*+"""
)
_WORD = re.compile(r"\S+")
# Sentences longer than RUN_ON_WORDS words are split into clauses of at most CLAUSE_WORDS words.
RUN_ON_WORDS, CLAUSE_WORDS = 50, 12
_HASH_BYTES = 16
_SPAN_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, hash_high bigint, hash_low bigint, start int, end int, seen boolean"


@dataclass(frozen=True)
class SpanRule:
    """Settings for the sentence windows (spans) compared during deduplication.

    A span is `sentences` consecutive sentences. Short sentences recur by chance, so a window under `min_words` words
    is extended to that length, once forwards and once backwards. A passage of a few long sentences would be missed,
    so a window with fewer sentences also counts as a span if it has at least `long_words` words.
    """

    sentences: int = 3
    min_words: int = 16
    long_words: int = 25

    def runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return a text's spans as half-open ranges of sentence indices, given each sentence's word count."""
        word_offsets = list(accumulate(word_counts, initial=0))
        n_sentences = len(word_counts)
        spans = set()
        for i, offset in enumerate(word_offsets):
            stop = max(
                i + self.sentences, bisect_left(word_offsets, offset + self.min_words)
            )
            if (
                stop := min(stop, bisect_left(word_offsets, offset + self.long_words))
            ) <= n_sentences:
                spans.add((i, stop))
            first = min(
                i - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            if first >= 0:
                spans.add((first, i))
        return sorted(spans)


def find_repeated_ranges(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ranges covering exactly the previously seen spans: document `key`, and `start` and `end` in code points.

    Sentences are compared word by word, ignoring whitespace differences. The first occurrence is the one with the
    smallest `doc_id` (nulls first), then the smallest text hash, then the smallest offset in the text.

    Identical spans are grouped in a single shuffle on a 128-bit hash. A span already seen in its own batch is a known
    duplicate and is salted to avoid skew, so even a passage in every document adds at most one row per batch to a
    single window partition.
    """
    texts = prepare_for_python_udf(docs.select("doc_id", "text")).select(
        document_key().alias("key"), "text"
    )
    spans = texts.mapInArrow(partial(_hash_spans, rule), _SPAN_SCHEMA)
    salt = F.when(F.col("seen"), F.hash("key", "start"))
    hash_window = Window.partitionBy("hash_high", "hash_low", salt).orderBy(
        "key", "start"
    )
    duplicates = spans.withColumn("occurrence", F.rank().over(hash_window)).filter(
        "seen OR occurrence > 1"
    )
    return duplicates.select("key", "start", "end")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences covered by `find_repeated_ranges`, keeping all rows and columns and adding `removed_chars`.

    The rest of each text is unchanged, and `n_chars` is updated. A text may become empty. Null, empty and short texts
    have no spans and are unchanged. Long texts are searched in full, including for internal repeats. Rows with the
    same `doc_id` and text are treated as one document and get the same result. Empty input returns no rows.
    """
    removed_chars = F.coalesce(F.length("row.text") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    return unpack_rows_with_text(
        _strip_repeated_ranges(docs, rule), removed_chars=removed_chars
    )


def drop_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Like `remove_repeated_spans`, but return only the input columns and drop documents that lose all their words."""
    should_keep = F.col("text").rlike(r"(?U)\S") | F.col("text").eqNullSafe(
        F.col("row.text")
    )
    return unpack_rows_with_text(_strip_repeated_ranges(docs, rule).filter(should_keep))


def _strip_repeated_ranges(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each `row` with its deduplicated `text`. Only texts that change are sent to the removal UDF."""
    cuts = F.sort_array(F.collect_set(F.array("start", "end"))).alias("cuts")
    rows = to_keyed_rows(docs).join(
        materialize(find_repeated_ranges(docs, rule).groupBy("key").agg(cuts)),
        "key",
        "left",
    )
    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in downstream filters on the text.
    remove_ranges_udf = batch_udf(_remove_ranges_batch, "string").asNondeterministic()
    deduplicated_text = remove_ranges_udf(
        F.when(F.isnotnull("cuts"), F.col("row.text")), "cuts"
    )
    return rows.select("row", F.coalesce(deduplicated_text, "row.text").alias("text"))


def sentences(text: str) -> tuple[list[int], list[list[str]]]:
    """Split a text into sentences, returning their boundaries (each start, then the final end) and their words.

    Transcripts and lists lack sentence punctuation, so a passage within them would never be a separate sentence. Such
    text is split by content-defined chunking: boundaries depend only on nearby words, so a passage is split the same
    way wherever it appears.
    """
    bounds = [len(text) - len(text.lstrip())]
    bounds += [match.end() for match in _SENTENCE_END.finditer(text, bounds[0])]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    starts, sentence_words = [], []
    for start, end in pairwise(bounds):
        words = text[start:end].split()
        if len(words) <= RUN_ON_WORDS:
            starts.append(start)
            sentence_words.append(words)
            continue
        word_offsets, clause_starts = [
            word.start() for word in _WORD.finditer(text, start, end)
        ], _find_clause_starts(words)
        starts += [word_offsets[first] for first in clause_starts]
        sentence_words += [
            words[first:stop] for first, stop in pairwise([*clause_starts, len(words)])
        ]
    return [*starts, bounds[-1]], sentence_words


def _find_clause_starts(words: list[str]) -> list[int]:
    """Return index 0 and the minimum-hash index of each `CLAUSE_WORDS` window (winnowing, Schleimer et al. 2003)."""
    hashes = np.fromiter((zlib.crc32(word.encode()) for word in words), np.uint32)
    min_offsets = sliding_window_view(hashes, CLAUSE_WORDS).argmin(axis=1)
    return np.union1d(0, min_offsets + np.arange(len(min_offsets))).tolist()


def _extract_spans(text: str, rule: SpanRule) -> tuple[bytes, list[int]]:
    """Return the concatenated hashes of a text's spans, and their interleaved start and end offsets."""
    bounds, sentence_words = sentences(text)
    sentence_bytes = [" ".join(words).encode() for words in sentence_words]
    hashes = b"".join(map(xxhash.xxh3_128_digest, sentence_bytes))
    # For scripts written without spaces, count one word per 16 bytes.
    spans = rule.runs(
        [
            max(len(words), len(encoded) // 16)
            for words, encoded in zip(sentence_words, sentence_bytes)
        ]
    )
    span_hashes = [
        xxhash.xxh3_128_digest(hashes[first * _HASH_BYTES : stop * _HASH_BYTES])
        for first, stop in spans
    ]
    return b"".join(span_hashes), [bounds[i] for span in spans for i in span]


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_spans = [
            _extract_spans(text or "", rule) for text in batch["text"].to_pylist()
        ]
        high, low = (
            np.frombuffer(b"".join(hashes for hashes, _ in doc_spans), np.int64)
            .reshape(-1, 2)
            .T
        )
        start, end = (
            np.array([bound for _, bounds in doc_spans for bound in bounds], np.int32)
            .reshape(-1, 2)
            .T
        )
        row_index = np.repeat(
            np.arange(len(batch)), [len(bounds) // 2 for _, bounds in doc_spans]
        )
        sort_key = _rank_keys(batch["key"])[row_index] << 32 | start

        order = np.lexsort((sort_key, low, high))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        seen = np.empty(len(order), bool)
        seen[order] = (
            sort_key[order] > sort_key[order[is_first]][np.cumsum(is_first) - 1]
        )
        keep_mask, end = ~seen, end.copy()
        keep_mask[seen], end[seen] = _merge_intervals(
            row_index[seen], start[seen], end[seen]
        )
        columns = {
            "hash_high": high,
            "hash_low": low,
            "start": start,
            "end": end,
            "seen": seen,
        }
        yield pa.record_batch({"key": batch["key"].take(row_index), **columns}).filter(
            keep_mask
        )


def _merge_intervals(
    row_index: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, which must be sorted by row and start.

    Returns, for each range, whether it starts a merged interval and where that interval ends.
    """
    max_end = np.maximum.accumulate(row_index << 32 | end)
    is_first = np.ones(len(row_index), bool)
    is_first[1:] = (row_index << 32 | start)[1:] > max_end[:-1]
    return is_first, max_end[np.roll(is_first, -1)][np.cumsum(is_first) - 1] - (
        row_index << 32
    )


def _rank_keys(keys: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each document key, matching Spark's sort order."""
    doc_id_ranks, text_hash_ranks = (
        pc.rank(field, null_placement="at_start", tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
        for field in keys.flatten()
    )
    return np.unique(doc_id_ranks << 32 | text_hash_ranks, return_inverse=True)[1]


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_ranges, texts.to_pylist(), cuts.to_pylist()), pa.large_string()
    )


def _remove_ranges(text: str | None, cuts: list[list[int]] | None) -> str | None:
    """Remove the sorted, possibly overlapping ranges in `cuts` from `text`."""
    if text is None:
        return None
    segments, position = [], 0
    for start, end in cuts:
        segments.append(text[position:start])
        position = max(position, end)
    return "".join(segments) + text[position:]
