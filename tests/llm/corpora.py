"""Small test corpora. All texts and identifiers are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.storage.scratch import materialize

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row language score counts kept n_words ids decoded fingerprint keeper origin start length group digest "
    "n_tokens lang_pred draw cuts removed_chars spans text_id form row_count value _salt"
).split()
SYLLABLES = {
    "en": "th an er in re on nd st ing tion ble wh".split(),
    "de": "sch ung keit ein ge ü ä ß lich pf tz ver".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щ".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "It's  here,\n\n isn't it?  we'll   see \r\n",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "İstanbul ΟΔΟΣ e\u0301 \u212b no\u00a0break\u2003em \x00\x1c 日本語の文。 🙂👍🏽",
    "12345 3.14 x²",
    "a" * 5000 + " " * 300 + "=" * 700,
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words from the syllables of `lang`."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0])
    return "".join(parts).rstrip(" ,.\n") + "."


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, null ids, one id with two texts, and duplicate rows."""
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    rows += [
        (2**40, generate_text(9001, 70_000), "en"),
        (None, generate_text(9002, 60), None),
        (None, None, None),
    ]
    return (
        rows
        + [(-5, generate_text(9003, 50), "en"), (-5, generate_text(9004, 50), "en")]
        + [(-7, generate_text(9005, 80), "en")] * 3
    )


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Materialize (doc_id, text) or (doc_id, text, lang) rows as a DataFrame, with `CONFLICTING_COLUMNS` by default."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang[0] if lang else "en",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, *lang in rows
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(2)
    return materialize(
        docs.withColumns(
            {
                name: F.lit("extra")
                for name in CONFLICTING_COLUMNS
                if add_conflicting_columns
            }
        )
    )
