"""Regroup the lines of large CSV files into record-aligned parts within the reading tasks.

Spark splits a text file at any newline, even one inside a quoted field. A first pass finds the
splits that start mid-record, so only records that cross a split boundary need to be shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cellarwork.execution import stage
from cellarwork.operators.lookups import Lookup
from cellarwork.sources.csv_syntax import (
    MAX_FIELD_NEWLINES,
    NEXT_RECORD,
    OPEN_QUOTE_LINE,
    QUOTE_NEUTRAL_LINE,
)

PART_LINES = 4096
# The header of a large file must appear within this many lines of its first split.
HEADER_LINES = 1000
SUMMARY_SCHEMA = (
    "file string, split long, lines long, first_active long, last_active long, "
    "ends_open boolean, ends_open_if_inside boolean, opening string"
)
PART_SCHEMA = "file string, part long, body string, continues boolean, is_cut boolean"


class Line(NamedTuple):
    """A line of CSV text and its effect on the quote state.

    ``opens`` and ``stays_open`` indicate whether the line ends inside quotes when it starts outside
    or inside them, respectively. ``is_quiet`` marks a quote-neutral line.
    """

    file: str
    split: int
    text: str
    is_quiet: bool
    opens: bool
    stays_open: bool


def split_into_parts(lines_df: DataFrame) -> DataFrame:
    """Group a line-based text scan into ordered parts, each starting with its file's header."""
    file_key = F.struct(*lines_df.drop("value").columns, "_metadata.file_path")
    text = F.col("value")
    lines = lines_df.select(
        F.to_json(file_key),
        "_metadata.file_block_start",
        F.make_valid_utf8(text),
        text.rlike(QUOTE_NEUTRAL_LINE),
        text.rlike(OPEN_QUOTE_LINE),
        F.concat(F.lit('"'), text).rlike(OPEN_QUOTE_LINE),
    ).toDF(*Line._fields)
    quote_flags = lines.withColumn("text", F.when(F.col("split") == 0, F.col("text")))
    summaries = stage(
        quote_flags.mapInArrow(_summarize_splits, SUMMARY_SCHEMA), "csv-splits"
    )
    # Safe to collect: one small row per split, and the driver already holds the list of splits.
    boundaries = list(
        _find_quoted_boundaries(sorted(summaries.drop("opening").collect()))
    )

    def build_parts(df: DataFrame) -> DataFrame:
        return df.mapInArrow(lambda batches: _parts(batches, boundaries), PART_SCHEMA)

    is_fragment = F.col("continues") | F.col("is_cut")
    parts = build_parts(lines).filter(~is_fragment).select("file", "part", "body")
    if boundaries:
        parts = parts.union(
            _merge_fragments(
                build_parts(_filter_boundary_splits(lines, boundaries)).filter(
                    is_fragment
                )
            )
        )

    header = F.regexp_extract("opening", NEXT_RECORD, 1).alias("header")
    headers = Lookup.of(summaries.filter("split = 0").select("file", header))
    content = F.concat_ws("\n", F.when(F.col("part") > 0, F.col("header")), "body")
    parsed_file_key = F.from_json(
        "file", lines_df.select(file_key).schema[0].dataType
    ).alias("named")
    parts_with_headers = headers.join_to(parts, ["file"]).select(
        parsed_file_key, "part", content.alias("content")
    )
    return parts_with_headers.select("named.*", "part", "content")


def _filter_boundary_splits(lines: DataFrame, boundaries: list) -> DataFrame:
    """Filter to the splits adjacent to ``boundaries``, preserving line order.

    If the lookup is too large to broadcast, return all lines, since a shuffle would reorder them.
    """
    splits = sorted({(file, split) for file, *pair in boundaries for split in pair})
    split_lookup = Lookup.of(
        lines.sparkSession.createDataFrame(splits, "file string, split long")
    )
    return (
        split_lookup.join_to(lines, ["file", "split"], "inner")
        if split_lookup.fits_broadcast
        else lines
    )


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[Line]]]:
    lines = (
        line for batch in batches for line in map(Line, *batch.to_pydict().values())
    )
    return groupby(lines, attrgetter("file", "split"))


def _group_lines_into_records(
    lines: Iterable[Line], is_inside: bool
) -> Iterator[list[str]]:
    """Group lines at record boundaries. The last group may be incomplete if input ends mid-record."""
    record, neutral_count = [], 0
    for line in lines:
        record.append(line.text)
        neutral_count = neutral_count + 1 if line.is_quiet else 0
        is_inside = (
            line.stays_open if is_inside else line.opens
        ) and neutral_count < MAX_FIELD_NEWLINES
        if not is_inside:
            yield record
            record = []
    if record:
        yield record


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's first and last non-neutral line numbers and its final quote state."""
    for (file, split), lines in _group_lines_by_split(batches):
        first_active = last_active = -1
        ends_open, leading_lines = [False, True], []
        for index, line in enumerate(lines):
            if split == 0 and index < HEADER_LINES:
                leading_lines.append(line)
            if not line.is_quiet:
                can_close = (
                    first_active < 0 or index - last_active <= MAX_FIELD_NEWLINES
                )
                ends_open = [
                    line.stays_open if is_open and can_close else line.opens
                    for is_open in ends_open
                ]
                first_active = index if first_active < 0 else first_active
                last_active = index
        leading_records = map(
            "\n".join, _group_lines_into_records(leading_lines, is_inside=False)
        )
        header = next((text for text in leading_records if text.strip("\ufeff\r")), "")
        yield _to_single_row_batch(
            file, split, index + 1, first_active, last_active, *ends_open, header
        )


def _find_quoted_boundaries(summaries: Iterable[Row]) -> Iterator[tuple[str, int, int]]:
    """Yield the file and both adjacent splits for each boundary inside a quoted field."""
    for file, splits in groupby(summaries, attrgetter("file")):
        is_inside, neutral_count, spanned_splits = False, 0, []
        for summary in splits:
            spanned_splits.append(summary.split)
            if summary.first_active < 0:
                neutral_count += summary.lines
                continue
            is_inside = (
                is_inside and neutral_count + summary.first_active < MAX_FIELD_NEWLINES
            )
            if is_inside:
                yield from ((file, *pair) for pair in pairwise(spanned_splits))
            is_inside = summary.ends_open_if_inside if is_inside else summary.ends_open
            neutral_count, spanned_splits = summary.lines - 1 - summary.last_active, [
                summary.split
            ]


def _parts(
    batches: Iterable[pa.RecordBatch], boundaries: list
) -> Iterator[pa.RecordBatch]:
    """Yield parts of about ``PART_LINES`` lines, with separate fragments for cross-split records."""
    truncated_splits = {(file, before) for file, before, _ in boundaries}
    continued_splits = {(file, after) for file, _, after in boundaries}
    for key, lines in _group_lines_by_split(batches):
        groups = _group_records_into_parts(
            _group_lines_into_records(lines, key in continued_splits),
            key in continued_splits,
            key in truncated_splits,
        )
        # A split of n bytes has at most n + 1 lines, so part numbers increase across the file.
        for part_number, (part_lines, continues, is_cut) in enumerate(
            groups, start=2 * key[1]
        ):
            yield _to_single_row_batch(
                key[0], part_number, "\n".join(part_lines), continues, is_cut
            )


def _group_records_into_parts(
    records: Iterator[list[str]], continues: bool, is_cut: bool
) -> Iterator[tuple]:
    """Batch records into parts, avoiding breaks after empty lines so the first has the header."""
    part_lines, pending_record = [], next(records)
    for record in records:
        part_lines += pending_record
        if continues or len(part_lines) >= PART_LINES and part_lines[-1].strip("\r"):
            yield part_lines, continues, False
            part_lines, continues = [], False
        pending_record = record
    if part_lines and is_cut:
        yield part_lines, False, False
        part_lines = []
    yield part_lines + pending_record, continues, is_cut


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble each cross-split record by concatenating its fragments in order."""
    file_window = Window.partitionBy("file").orderBy("part")
    start_part = F.max(F.when(~F.col("continues"), F.col("part"))).over(file_window)
    bodies = F.sort_array(F.collect_list(F.struct("part", "body")))["body"]
    keyed_fragments = fragments.withColumn("beginning", start_part)
    return keyed_fragments.groupBy("file", "beginning").agg(F.array_join(bodies, "\n"))


def _to_single_row_batch(*values: object) -> pa.RecordBatch:
    return pa.record_batch({str(index): [value] for index, value in enumerate(values)})
