"""Predefined queries that apply each corpus operator to a full table.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.llm.embedding_dedup import find_embedding_duplicates
from cellarwork.llm.html_extraction import extract_main_text, fit_labeller
from cellarwork.llm.license_scans import scan_licenses
from cellarwork.llm.lm_scoring import CorpusModel
from cellarwork.llm.packing import tokenize_and_chunk, pack_chunks
from cellarwork.llm.quality_rules import evaluate_quality
from cellarwork.llm.secret_scans import PATTERN_KINDS, scan_secrets
from cellarwork.llm.sentencepiece_codec import encode_texts
from cellarwork.llm.simhash import simhash_groups
from cellarwork.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from cellarwork.llm.word_cache import resolve_tokenizer_path
from cellarwork.sources import files
from cellarwork.sources.tables import read_table

SMALL_SPLIT_BYTES = 4 << 20
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FOLDS, HELD_OUT_FOLD = 7, 2

SITE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its first column if too small for one split per core."""
    path = f"{data_dir}/{name}.parquet"
    df = read_table(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < num_cores
    if (
        has_few_files
        and files.get_total_bytes(spark, path) < num_cores * SMALL_SPLIT_BYTES
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, the matching passage and all detected licenses."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        F.get("matches.passage", 0).alias("passage"),
        F.array_join("matches.license", ",").alias("licenses"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and whether it is retained."""
    return find_embedding_duplicates(
        read_table(spark, f"{data_dir}/embeddings.parquet")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models fit with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    scores = CorpusModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, verified by round trip and against SentencePiece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_texts(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir), verify=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to its URL terms."""
    results = classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    return results.withColumn("terms", F.array_join("terms", ","))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a pattern-match hash."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(labels, ",")

    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's certified cutoffs."""
    labels = read_table(spark, f"{data_dir}/labels.parquet")
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    trailing_columns = ["n_capitals", "n_letters"]
    return results.select(*results.drop(*trailing_columns).columns, *trailing_columns)
