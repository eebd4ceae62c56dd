"""Byte-level BPE encoding and decoding using forced-boundary splitting. Token ids match the `tokenizers` library.

Token ids are stored as one `binary` value per text, packed as little-endian unsigned 32-bit integers. Training loaders
read this format directly (`numpy.frombuffer(ids, "<u4")`), and Spark can slice, count and checksum it without unpacking.
"""

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    to_binary_array,
    concatenate_parts,
    flatten_bytes,
    lengths_to_offsets,
)
from tillroll.llm.documents import batch_udf, prepare_for_python_udf
from tillroll.llm.merges import (
    BYTE_SYMBOLS,
    ID_TYPE,
    MergeTable,
    byte_pairs,
    build_byte_pair_mask,
    symbol_bytes,
)

# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single character.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"
# Possible lead bytes of a whitespace character in UTF-8.
_MAYBE_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Pipeline steps of a tokenizer that lowercases the text, drops whitespace and splits the rest into words.
_NORMALISING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Pipeline steps of a tokenizer that preserves every byte.
_LOSSLESS_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]
_DECODE_BATCH_BYTES = 2**20


def encode(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add an `ids` column with the packed token ids of each full text.

    Null or empty text yields no ids. Special tokens that appear in the text are encoded as such, but none are inserted.
    Each row is encoded independently, regardless of its other columns. An existing `ids` column is replaced.
    """
    # Mark the UDF nondeterministic so Catalyst cannot duplicate the call in each downstream expression that reads the ids.
    encode_udf = batch_udf(codec.encode, "binary").asNondeterministic()
    return prepare_for_python_udf(docs).withColumn("ids", encode_udf("text"))


def decode(encoded_df: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add or replace a `decoded` column with the text of each row's packed `ids`, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    if codec.folds_text:
        raise ValueError(
            "this tokenizer drops case and white space, so its ids cannot be decoded"
        )
    return encoded_df.withColumn(
        "decoded", batch_udf(codec.decode, "string", _DECODE_BATCH_BYTES)("ids")
    )


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer's pipeline makes it unsafe to split the text into words before encoding."""


class BytePairCodec:
    """A byte-level BPE tokenizer loaded into a few megabytes of lookup tables, which are serialized with each task."""

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        spec = json.loads(tokenizer.to_str())
        if not _is_supported(spec):
            raise UnsupportedTokenizer(
                f"{path} is not a plain byte-level BPE tokenizer"
            )
        self.folds_text = _get_pipeline_steps(spec) == _NORMALISING_STEPS
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")

        model = spec["model"]
        vocabulary = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token not in self.added
        }
        self.merges = MergeTable(
            vocabulary, model["merges"], model["end_of_word_suffix"] or ""
        )
        id_to_bytes = {
            token_id: symbol_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        # The last entry is an empty sentinel for unknown ids.
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        word_ends = [
            (letter + punct).encode()
            for letter in string.ascii_letters
            for punct in string.punctuation
        ]
        self.ends_word = build_byte_pair_mask(word_ends) & ~build_byte_pair_mask(
            [token.encode() for token in self.added]
        )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token ids of each text. Each distinct word in the batch is encoded only once."""
        data, offsets = flatten_bytes(texts)
        word_offsets = self._word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_ids = self._encode_words(words.dictionary.cast(pa.large_string()))
        return concatenate_parts(
            word_ids, words.indices, np.searchsorted(word_offsets, offsets)
        )

    def decode(self, packed_ids: pa.Array) -> pa.LargeStringArray:
        """Decode each value of packed token ids to text."""
        data, offsets = flatten_bytes(packed_ids)
        ids = np.minimum(data.view(ID_TYPE), len(self.spellings) - 1)
        text_bytes = concatenate_parts(self.spellings, ids, offsets // ID_TYPE.itemsize)
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.large_string(),
        )

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return guaranteed pre-token start offsets: the space before a word, and punctuation after a letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.ends_word[byte_pairs(data)]
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~_MAYBE_WHITESPACE_LEAD_BYTE[data[1:][spaces]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode plain-letter words as single pre-tokens, and pre-tokenize the rest with the tokenizer's pipeline."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        if self.folds_text:
            plain = pc.utf8_lower(pc.ascii_ltrim(plain, " "))
        encoded = pa.concat_arrays(
            [
                self.merges.encode(plain),
                self._encode_mixed(words.filter(~is_plain).to_pylist()),
            ]
        )
        return encoded.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    def _encode_mixed(self, words: list[str]) -> pa.LargeBinaryArray:
        added_index = {token: index for index, token in enumerate(self.added)}
        pretoken_index: dict[str, int] = {}
        part_indices, offsets = [], [0]
        for word in words:
            for part in self.added_pattern.split(word):
                if part in added_index:
                    part_indices.append(added_index[part])
                    continue
                normalized = (
                    self.normalizer.normalize_str(part) if self.folds_text else part
                )
                for pretoken, _ in self.pre_tokenizer.pre_tokenize_str(normalized):
                    part_indices.append(
                        pretoken_index.setdefault(
                            pretoken, len(added_index) + len(pretoken_index)
                        )
                    )
            offsets.append(len(part_indices))
        added_ids = to_binary_array(
            np.array(list(self.added.values()), ID_TYPE),
            lengths_to_offsets([1] * len(added_index)),
        )
        merged_ids = self.merges.encode(
            pa.array(map(symbol_bytes, pretoken_index), pa.large_binary())
        )
        parts = pa.concat_arrays([added_ids, merged_ids])
        return concatenate_parts(
            parts, np.array(part_indices, np.int64), np.array(offsets)
        )


def _get_pipeline_steps(spec: dict) -> list[dict]:
    stages = [
        (spec["normalizer"], "normalizers"),
        (spec["pre_tokenizer"], "pretokenizers"),
    ]
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    suffix = model.get("end_of_word_suffix") or ""
    return (
        model["type"] == "BPE"
        and _get_pipeline_steps(spec) in (_LOSSLESS_STEPS, _NORMALISING_STEPS)
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            symbol + ending in model["vocab"]
            for symbol in BYTE_SYMBOLS
            for ending in ("", suffix)
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and all(
            token["special"] and " " not in token["content"] for token in added_tokens
        )
    )
