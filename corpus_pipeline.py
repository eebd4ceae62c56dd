"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage and writes its result as a Parquet table. Rerunning with
the same output folder resumes after the last completed stage.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.documents import read_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import SEQUENCE_END_ID, WORD_TOKENIZER
from tillroll.llm.sanitise import sanitise
from tillroll.llm.sentence_spans import drop_repeated_passages
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.tokenizer import load_tokenizer, resolve_tokenizer_path
from tillroll.session import build_session
from tillroll.storage.folders import resolve_output_folder
from tillroll.storage.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's perplexity band."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (SimHash of 3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate sentence spans after their first occurrence, and drop documents with no other content."""
    return drop_repeated_passages(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers, and generalise or redact terms that would allow re-identification."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece, with its token ids, to a position in a 2,048-token sequence."""
    return pack_documents(
        docs, load_tokenizer(resolve_tokenizer_path(WORD_TOKENIZER)), SEQUENCE_END_ID
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the folder's `documents.parquet`, and return the stored result of the last."""
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = folder.write_once(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    run(build_session("tillroll corpus pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
