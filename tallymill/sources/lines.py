"""Read text files as numbered lines and split lines into CSV fields."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.filesystem import root_depth
from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.text import is_blank
from tallymill.operators.conform import with_datetime_formats
from tallymill.plans.scratch import materialize
from tallymill.sources.files import Source, as_source_spec, is_parquet_path, read_source

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
COMPRESSED_SUFFIXES = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")
# Keep carriage returns on read, so line lengths can be reconciled with the file size.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Matches one field and its trailing comma. Captures the contents of a properly quoted field, or
# everything up to the next comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'\G"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read `file_name`, `line_no` and `line_text` from text files or an existing table of lines.

    Large files are read in parallel blocks, so no task has to read a whole file. Lines end in LF or
    CRLF. Directories are read recursively, and `file_name` is relative to the source directory.
    """
    spec = as_source_spec(source)
    if isinstance(spec.rows, DataFrame) or is_parquet_path(spark, spec.rows):
        return read_source(spark, spec)
    path = os.fspath(spec.rows)
    text = spark.read.options(**TEXT_OPTIONS).text(path)
    lines = number_lines(locate_lines(text, path), lambda df: materialize(df, "lines"))
    if any(
        file.rpartition(".")[2] in COMPRESSED_SUFFIXES for file in text.inputFiles()
    ):
        with_bom = lines.join(
            _detect_compressed_boms(spark, path), ["file_name", "line_no"], "left"
        )
        lines = with_bom.withColumn(
            "line_text", F.concat_ws("", "mark", "line_text")
        ).drop("mark")
    return with_datetime_formats(lines, spec.date_layouts, spec.time_layouts)


def _file_name(spark: SparkSession, path: str) -> Column:
    root_pattern = (
        rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]*){{{root_depth(spark.sparkContext, path)}}}/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", root_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _detect_compressed_boms(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name`, `line_no` and `mark` for each compressed file that starts with a BOM.

    Uses the multiline CSV reader because, unlike the text reader, it preserves every decoded byte.
    """
    raw_df = spark.read.csv(
        path,
        "opening string",
        sep="\uffff",
        quote="",
        encoding="ISO-8859-1",
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{{{','.join(COMPRESSED_SUFFIXES)}}}",
    )
    has_bom = F.col("opening").startswith(BYTE_ORDER_MARK.encode().decode("latin-1"))
    files = raw_df.groupBy(_file_name(spark, path)).agg(
        F.first(has_bom).alias("is_marked")
    )
    return files.filter("is_marked").select(
        "file_name", F.lit(1).alias("line_no"), F.lit(BYTE_ORDER_MARK).alias("mark")
    )


def locate_lines(text: DataFrame, path: str) -> DataFrame:
    """Add file and block metadata to the lines of a batch or streaming text read of `path`."""
    file_name = _file_name(text.sparkSession, path)
    return text.select(
        file_name, "_metadata.file_size", "_metadata.file_block_start", "value"
    )


def number_lines(
    lines: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Assign line numbers from each line's position in its block and earlier blocks' line counts.

    `lines` comes from `locate_lines`. It is read twice and must be partitioned identically both
    times. A micro-batch guarantees this; for a batch read, `checkpoint` must materialize the rows.
    """
    indexed = checkpoint(lines.withColumn("sequence", F.monotonically_increasing_id()))
    line_no = F.col("sequence") + F.col("offset")
    text = F.regexp_replace("value", r"\r\z", "")
    with_bom = F.when(
        F.col("has_mark") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), text)
    )
    return indexed.join(
        checkpoint(_block_offsets(indexed)), ["file_name", "file_block_start"]
    ).select(
        "file_name",
        line_no.alias("line_no"),
        with_bom.otherwise(text).alias("line_text"),
    )


def _block_offsets(lines: DataFrame) -> DataFrame:
    """Return each block's offset from `sequence` to line number, and whether its file has a BOM."""
    blocks = lines.groupBy("file_name", "file_size", "file_block_start").agg(
        F.count("*").alias("lines"),
        F.min("sequence").alias("start"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_name")
    lines_before = F.sum("lines").over(file_window.orderBy("file_block_start")) - F.col(
        "lines"
    )
    # Spark's reader strips the BOM, so detect it as three bytes missing from the line lengths, or
    # two if the file has no trailing newline. This check does not work for compressed files.
    is_compressed = F.substring_index("file_name", ".", -1).isin(*COMPRESSED_SUFFIXES)
    unaccounted_bytes = F.col("file_size") - F.sum("bytes").over(file_window)
    return blocks.select(
        "file_name",
        "file_block_start",
        (lines_before - F.col("start") + 1).alias("offset"),
        (unaccounted_bytes.isin(2, 3) & ~is_compressed).alias("has_mark"),
    )


def starts_with_bom() -> Column:
    """Return whether a line is the first in its file and starts with a byte-order mark (BOM)."""
    return (F.col("line_no") == 1) & F.col("line_text").startswith(BYTE_ORDER_MARK)


def strip_bom() -> Column:
    """Return `line_text` with any leading BOM removed from the first line of each file."""
    text = F.col("line_text")
    return F.when(starts_with_bom(), F.substr(text, F.lit(2))).otherwise(text)


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line and any blank lines."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank("line_text"))


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of fields, to be read with `get_field`.

    Commas inside a quoted field are not delimiters, and the enclosing quotes are removed.
    Whitespace is preserved, and quotes that do not enclose a whole field are treated as literals.
    """
    line = as_column(line)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unescape(text: ColumnOrName) -> Column:
    """Unescape doubled quotes in a CSV field."""
    return F.replace(text, F.lit('""'), F.lit('"'))


def get_field(fields: ColumnOrName, index: int) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is empty or missing."""
    text = F.get(fields, index)
    return F.when(text != "", unescape(text))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a `cells` column containing the array of each line's CSV fields.

    Exploding a single-element array stops the optimizer from inlining the split expression into
    every downstream filter that references a field.
    """
    return lines.withColumn("cells", F.explode(F.array(split_fields(strip_bom()))))
