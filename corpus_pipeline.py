"""Transform raw documents into packed training sequences.

    spark-submit --py-files cellarwork.zip corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage reads
the full output of the previous stage and writes Parquet before the next one starts. Texts are not
truncated, empty input produces empty output, and extra columns pass through until packing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import new_scratch_path, scratch_scope
from cellarwork.llm.packing import tokenize_and_chunk, pack_chunks
from cellarwork.llm.quality_rules import drop_low_quality
from cellarwork.llm.queries import BYTE_LEVEL_TOKENIZER, read_corpus_table
from cellarwork.llm.secret_scans import redact_secrets
from cellarwork.llm.simhash import drop_near_duplicates
from cellarwork.llm.word_cache import resolve_tokenizer_path
from cellarwork.session import build_cli_session
from cellarwork.sources.tables import read_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on labelled data.

    Null and empty texts are dropped. Null is treated as a separate language, and duplicate rows
    are preserved.
    """
    return drop_low_quality(docs, read_table(spark, f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash near-duplicate cluster.

    Identical rows share a cluster, as do all texts with no words. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null text stays null and has a null ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per chunk with its token ``ids``, their checksum and its sequence position.

    Null or empty text produces only the end-of-document token. Duplicate rows are each packed.
    """
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage writes to a new directory named after it, under ``output_dir`` or, by default, the
    shared scratch directory. An existing directory raises an error and is not overwritten.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, apply_stage in STAGES:
        with scratch_scope(spark):
            apply_stage(spark, docs, data_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that receives one table per stage")
    args = parser.parse_args()
    run(build_cli_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
