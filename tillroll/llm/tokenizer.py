"""A common interface to the tokenizer file formats supported by the token operators."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tillroll.llm.arrays import flatten_bytes, iter_row_slices
from tillroll.llm.bpe import BytePairCodec, UnsupportedTokenizer
from tillroll.llm.merges import ID_TYPE

# The tokenizer libraries use on the order of a hundred bytes per token, so pass them smaller batches.
_LIBRARY_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class TextTokenizer:
    """Encodes texts as packed token ids, without special tokens, truncation or padding.

    `version` is a digest of the tokenizer file and library version. `ignores_spacing` is true if the type and amount
    of whitespace between words does not affect the ids.
    """

    encode: Callable[[pa.Array], pa.LargeBinaryArray]
    version: str
    ignores_spacing: bool = False

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array (ids, offsets), appending `end_id` to each document."""
        data, offsets = flatten_bytes(self.encode(texts))
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve a tokenizer file name against `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder and not Path(name).is_absolute():
        raise ValueError(
            f"give the full path of {name}, or set TOKENIZER_DIR to the folder that holds it"
        )
    return Path(folder or "", name)


def load_tokenizer(path: str | Path) -> TextTokenizer:
    """Load a `tokenizers` .json file or a `sentencepiece` .model file. Executors do not need a copy of the file.

    Token ids always match the library's. Plain byte-level BPE uses `BytePairCodec`, which is several times faster.
    """
    content = Path(path).read_bytes()
    library = sentencepiece if Path(path).suffix == ".model" else tokenizers
    version = hashlib.sha256(
        f"{library.__name__} {library.__version__}\n".encode() + content
    ).hexdigest()
    if library is sentencepiece:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return TextTokenizer(
            partial(_encode_lists, lambda texts: model.encode(texts, num_threads=1)),
            version,
        )
    try:
        codec = BytePairCodec(path)
    except UnsupportedTokenizer:
        return TextTokenizer(
            partial(_encode_lists, _build_library_encoder(content)), version
        )
    return TextTokenizer(codec.encode, version, codec.folds_text)


def _build_library_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def _encode_lists(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.LargeBinaryArray:
    row_slices = iter_row_slices(flatten_bytes(texts)[1], _LIBRARY_BATCH_BYTES)
    id_lists = (
        ids
        for row_slice in row_slices
        for ids in encode(texts[row_slice].fill_null("").to_pylist())
    )
    return pa.array(
        [np.array(ids, ID_TYPE).tobytes() for ids in id_lists], pa.large_binary()
    )
