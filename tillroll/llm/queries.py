"""Jobs that run the operators on a data directory with production settings.

Each job takes a Spark session and a directory containing `documents.parquet` or `embeddings.parquet`. Where an
operator's output is large, the job reports counts and digests instead, which can be used to compare runs.
Tokenizer files are loaded from the directory set by the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    language_id,
    packing,
    quality,
    sanitise,
    sentence_spans,
    simhash,
    token_counts,
    token_files,
)
from tillroll.llm.documents import read_documents
from tillroll.llm.identifiers import BASE_KINDS
from tillroll.llm.neighbours import NeighbourIndex
from tillroll.llm.tokenizer import load_tokenizer, resolve_tokenizer_path
from tillroll.storage.folders import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 1
# Embeddings whose id is divisible by this are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, its perplexity, its language's perplexity band and whether it is kept."""
    return quality.assess_quality(read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    codec = bpe.BytePairCodec(resolve_tokenizer_path(tokenizer))
    decoded = bpe.decode(
        bpe.encode(read_documents(spark, data_dir), codec).select("doc_id", "ids"),
        codec,
    )
    return decoded.select(
        "doc_id",
        bpe.count_token_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to range-coded token files, then read back each document's offset, length and CRC-32."""
    path = resolve_output_folder(spark, output_dir, "token_files").path("tokens")
    encoder = load_tokenizer(resolve_tokenizer_path(tokenizer))
    token_files.write_token_files(
        read_documents(spark, data_dir), path, encoder, FILE_END_ID
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id",
        "start",
        bpe.count_token_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length.

    The cache is stored in `output_dir`. Reuse the same directory to encode only new content.
    """
    cache_dir = resolve_output_folder(spark, output_dir, "token_counts").path(
        "token_counts"
    )
    encoder = load_tokenizer(resolve_tokenizer_path(tokenizer))
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), encoder, cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_LENGTH)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return the packing plan, which assigns each document chunk to a 2,048-token sequence and an offset in it."""
    encoder = load_tokenizer(resolve_tokenizer_path(tokenizer))
    return packing.pack_documents(
        read_documents(spark, data_dir), encoder, SEQUENCE_END_ID, keep_ids=False
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` from training so that accuracy can be measured."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_documents(spark, data_dir)
    predictions = language_id.predict_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, and the number of characters removed."""
    return sentence_spans.remove_repeated_spans(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Search the neighbour graph for the `k` nearest neighbours of every fiftieth embedding, excluding itself.

    The search is widened until its recall, measured against brute force and reported as `probe_recall`, is high enough.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return NeighbourIndex.build(embeddings).search_to_recall(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), k
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their offsets, and the offsets of all its spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    kind_names = [kind.name for kind in BASE_KINDS]
    return sanitise.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        F.sha2(format_spans(filter_spans_by_kind(*kind_names)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
