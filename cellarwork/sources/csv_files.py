"""Read and write CSV files with per-file headers using built-in string functions.

Spark's CSV source applies one header to all files, cannot count a record's fields, and reads a
file with quoted line breaks in a single task. This module resolves columns from each file's own
header, preserves text exactly, and reads large files in parallel.

Files are represented as a DataFrame with a ``content`` column. All other columns identify the file.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.errors import MissingInputError
from cellarwork.sources.csv_parts import split_into_parts
from cellarwork.sources.csv_syntax import FIELD, NEXT_RECORD
from cellarwork.sources.files import change_suffixes, resolve_local_path
from cellarwork.sources.merged_files import write_merged
from cellarwork.sources.tables import require_input

WHOLE_FILE_BYTES = 32 << 20
# Override Spark's defaults so that values are written unchanged.
WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_files(spark: SparkSession, path: str, allow_empty: bool = False) -> DataFrame:
    """Read the files at ``path`` into ``file_path``, ``part`` and ``content`` columns.

    Files larger than ``WHOLE_FILE_BYTES`` are split into ordered parts that together contain all
    records. Each part is CSV text with the file's header. Hive-style ``key=value`` directories add
    partition columns.
    """
    require_input(spark, path)
    text_df = spark.read.text(path, wholetext=True)
    if not allow_empty and not _has_matching_files(text_df):
        raise MissingInputError(f"There are no files with content at {path}.")
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    small_files_df = as_files(text_df.filter(~is_large))
    if not _has_matching_files(text_df.filter(is_large)):
        return small_files_df
    return small_files_df.unionByName(
        split_into_parts(spark.read.text(path, lineSep="\n").filter(is_large))
    )


def as_files(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``wholetext`` DataFrame to the ``read_files`` schema."""
    files_df = text_df.select("*", "_metadata.file_path", F.lit(1).alias("part"))
    return files_df.withColumnRenamed("value", "content")


def split_records(content: Column | str) -> Column:
    """Split file content into raw records, header first, skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(NEXT_RECORD))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    )
    line = F.concat(F.lit(","), without_trailing_cr.otherwise(record))
    return F.regexp_extract_all(line, F.lit(f",({FIELD})"))


def parse_fields(record: Column) -> Column:
    """Parse a record into unquoted values. Fields not fully enclosed in quotes are unchanged."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    return F.transform(split_raw_fields(record), unquote)


def header_names(files: DataFrame) -> DataFrame:
    """Return one row per column ``name`` in the header of each file or part."""
    header = parse_fields(F.regexp_extract("content", NEXT_RECORD, 1))
    return files.select(F.explode(header).alias("name"))


def split_header(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (column names) and ``records`` (raw data records)."""
    id_cols = [name for name in files.columns if name != "content"]
    lines = F.col("lines")
    return files.select(*id_cols, split_records("content").alias("lines")).select(
        *id_cols,
        F.coalesce(parse_fields(F.get(lines, 0)), F.array()).alias("header"),
        F.slice(lines, 2, F.size(lines)).alias("records"),
    )


def parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV files into one row per data record.

    Each row has the file's identifier columns, the record index (``place``) and ``columns`` as
    strings. Values come from the first matching column in the file's own header. They are null if
    empty or missing from the file or record. ``files`` may be a streaming DataFrame.
    """
    id_cols = [name for name in files.columns if name != "content"]
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    value_cols = [
        F.nullif(F.get("fields", F.get("positions", index)), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        split_header(files)
        .select(*id_cols, positions.alias("positions"), "records")
        # Use posexplode_outer so Catalyst does not split each file again to check for emptiness.
        .select(
            *id_cols,
            "positions",
            F.posexplode_outer("records").alias("place", "record"),
        )
        .filter(F.isnotnull("record"))
        .withColumn("fields", parse_fields(F.col("record")))
        .select(*id_cols, "place", *value_cols)
    )


def write_csv(rows: DataFrame, path: str, num_files: int | None = 1) -> None:
    """Overwrite ``path`` with UTF-8 CSV files.

    Values are preserved, except that nulls and empty strings become indistinguishable.

    Rows are formatted in one task per input partition. On a mounted file system, multiple tasks
    then write to each file without a shuffle. Other stores only support sequential writes, so one
    task per file copies the lines. With ``num_files=None``, each partition is written directly to
    its own file with no copy step, which suits large tables on such stores.
    """
    if not num_files:
        rows.write.options(**WRITE_OPTIONS).csv(
            path, "overwrite", header=True, lineSep="\n"
        )
        return
    spark = rows.sparkSession
    header = _to_csv_line(map(F.lit, rows.columns))
    lines_df = rows.select(
        _to_csv_line(rows[index] for index in range(len(rows.columns)))
    )
    bucketed_df = lines_df.withColumn("file", F.pmod(F.hash("line"), F.lit(num_files)))
    if local_dir := resolve_local_path(spark, path):
        write_merged(
            bucketed_df,
            local_dir,
            num_files,
            spark.range(1).select(header).first().line,
            ".csv",
        )
    else:
        _write_one_file_per_task(bucketed_df, path, num_files, header)


def _write_one_file_per_task(
    lines_df: DataFrame, path: str, num_files: int, header: Column
) -> None:
    headers_df = lines_df.sparkSession.range(num_files).select(
        header, F.col("id").alias("file"), F.lit(False).alias("is_data")
    )
    combined_df = headers_df.union(lines_df.withColumn("is_data", F.lit(True)))
    partitioned_df = combined_df.repartitionById(num_files, F.col("file").cast("int"))
    partitioned_df.sortWithinPartitions("is_data").select("line").write.mode(
        "overwrite"
    ).text(path)
    change_suffixes(lines_df.sparkSession, path, ".txt", ".csv")


def _to_csv_line(values: Iterable[Column]) -> Column:
    """Format values as a CSV record. A lone empty field is quoted, as readers skip empty lines."""

    def escape_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(F.when(text.rlike('[",\r\n]'), quoted), text, F.lit(""))

    line = F.concat_ws(",", *[escape_field(value.cast("string")) for value in values])
    return F.regexp_replace(line, r"\A\z", '""').alias("line")


def _has_matching_files(scan_df: DataFrame) -> bool:
    """Return whether any files remain after metadata filtering, without reading their contents."""
    return scan_df.rdd.getNumPartitions() > 0
