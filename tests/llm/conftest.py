"""Fixtures for the LLM tests. Set TOKENIZER_DIR to the folder containing the tokenizer files."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.corpora import edge_case_rows, create_docs_df
from tillroll.llm.queries import WORD_TOKENIZER
from tillroll.llm.tokenizer import TextTokenizer, load_tokenizer, resolve_tokenizer_path


@pytest.fixture(scope="session")
def awkward(spark) -> DataFrame:
    return create_docs_df(spark, edge_case_rows())


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return create_docs_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer() -> TextTokenizer:
    return load_tokenizer(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that uses the `tokenizers` library with the same tokenizer file."""
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
