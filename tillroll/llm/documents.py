"""What all operators on documents share: reading them, telling them apart, and handing their texts to Python."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import flatten_bytes, iter_row_slices
from tillroll.session import set_missing_configs
from tillroll.sizing import cores, size_in_bytes

# Python works on this much text at a time, or on one longer text.
BATCH_BYTES = 8 * 2**20
# Below this size per core a table is likely to be a single Parquet row group, which only one task can read.
REPARTITION_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """A join key that is never null and also tells apart different texts under one `doc_id`."""
    # With the very type that a stored key has, a join needs no cast, and later steps can reuse its shuffle.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Each document's `key` and, out of the way of any working column, its whole `row`."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def unpack_rows_with_text(rows: DataFrame, **more: Column) -> DataFrame:
    """Unpack each `row` with the new `text` beside it and further columns. Any `n_chars` follows a changed text."""
    text = F.col("text")
    row = F.col("row")
    row_type = rows.schema["row"].dataType
    changes = {"text": text, **more}
    if "n_chars" in row_type.names:
        recounted = F.length(text).cast(row_type["n_chars"].dataType)
        changes["n_chars"] = F.when(
            text.eqNullSafe(row["text"]), row["n_chars"]
        ).otherwise(recounted)
    columns = {name.lower(): row[name].alias(name) for name in row_type.names}
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in changes.items()}
        ).values()
    )


def spread(docs: DataFrame) -> DataFrame:
    """Give every core a share of a small table. A large one is left where it is."""
    tasks = cores(docs.sparkSession)
    if size_in_bytes(docs) >= tasks * REPARTITION_BYTES:
        return docs
    # Sorted, so that a repeated task sees the same batches.
    return docs.repartition(tasks, document_key()).sortWithinPartitions(document_key())


def prepare_for_python_udf(docs: DataFrame) -> DataFrame:
    """Prepare a table for costly work on its texts in Python."""
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has its own limit, send Python no more than it works on at a time."""
    set_missing_configs(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def batch_udf(
    function: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """A column function from one on Arrow arrays, which is called on `batch_bytes` of its first argument at most."""

    def in_batches(*columns: pa.Array) -> pa.Array:
        parts = list(iter_row_slices(flatten_bytes(columns[0])[1], batch_bytes)) or [
            slice(0, 0)
        ]
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    in_batches.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(in_batches, return_type)
