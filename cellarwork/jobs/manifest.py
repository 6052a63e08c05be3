"""Ingestion manifest: the export files a run read and what each contributed to the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.jobs.cleaning import with_fingerprint


def build_manifest(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file in ``archive``, matched to its parsed ``records`` by ``file_id``.

    Each row has the file's size and SHA-256 checksum, the first file it duplicates (``copy_of``)
    and its record count, split into duplicates of earlier files' records (``seen_earlier``),
    duplicates within the file (``repeated_inside``) and retained records (``kept``). Each review is
    attributed to the first file that contains it, which avoids a join on the fingerprint.
    """
    files = archive.select(
        "file_id",
        "file_name",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("checksum"),
    )
    originals = files.groupBy("checksum").agg(F.min("file_id").alias("original"))
    review_counts = with_fingerprint(records).groupBy(
        F.unhex("fingerprint").alias("review"), "file_id"
    )
    review_counts = review_counts.count()
    totals = review_counts.groupBy("file_id").agg(F.sum("count").alias("records"))
    first_seen_df = review_counts.groupBy("review").agg(
        F.min("file_id").alias("file_id"), F.min_by("count", "file_id").alias("count")
    )
    new_counts = first_seen_df.groupBy("file_id").agg(
        F.count("*").alias("kept"), F.sum("count").alias("new")
    )
    joined_df = files.join(originals, "checksum").join(totals, "file_id", "left")
    return (
        joined_df.join(new_counts, "file_id", "left")
        .fillna(0, ["records", "kept", "new"])
        .select(
            *files.columns,
            F.nullif("original", "file_id").alias("copy_of"),
            "records",
            (F.col("records") - F.col("new")).alias("seen_earlier"),
            (F.col("new") - F.col("kept")).alias("repeated_inside"),
            "kept",
        )
    )
