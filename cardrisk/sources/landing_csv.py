"""Parsing landed CSV export files that arrive as (file_name, line_no, line) rows.

Fields bind by position to the fixed export schema (Time, V1..V28, Amount,
Class).  A file is accepted only when every data line is valid; one bad line
rejects the whole file, so a half-loaded file never reaches the tables.
All parsing is built-in string functions (regular expressions, split,
casts), so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.operators.ranking import global_row_number
from cardrisk.schema import COMPONENTS

N_FIELDS = 31
# A decimal number: optional sign, digits with an optional point (or a leading
# point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
VALUE_COLUMNS = ["time_seconds", *COMPONENTS, "amount"]


def _field(fields: Column, i: int) -> Column:
    """Field i without spaces or surrounding double quotes; NULL when empty."""
    raw = F.trim(F.get(fields, i))
    unquoted = F.trim(F.regexp_replace(raw, r'^"(.*)"$', "$1"))
    return F.when(unquoted != F.lit(""), unquoted)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 1 is the header) split into fields with a validity flag.

    Returns file_name, line_no, the 31 typed values and ``valid``.
    """
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    data = distinct.where(F.col("line_no") > 1)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")  # one carriage return at most
    split = data.select("file_name", "line_no", F.split(text, ",", -1).alias("_f"))
    # Each step is its own projection so every field is cleaned once and the
    # checks refer to the cleaned columns, not to copies of their expressions.
    cleaned = split.select(
        "file_name", "line_no", F.size("_f").alias("_n"), *[_field(F.col("_f"), i).alias(f"_c{i}") for i in range(N_FIELDS)]
    )
    checks = [F.col("_n") == N_FIELDS]
    for i in range(N_FIELDS):
        pattern = INTEGER_PATTERN if i == N_FIELDS - 1 else DECIMAL_PATTERN
        fits = F.col(f"_c{i}").rlike(pattern)
        if pattern == INTEGER_PATTERN:
            fits &= F.col(f"_c{i}").try_cast("int").isNotNull()
        checks.append(F.col(f"_c{i}").isNull() | fits)
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & F.coalesce(c, F.lit(False))
    flagged = cleaned.withColumn("valid", valid)
    typed = [F.when(F.col("valid"), F.col(f"_c{i}").try_cast("double")).alias(name) for i, name in enumerate(VALUE_COLUMNS)]
    typed.append(F.when(F.col("valid"), F.col(f"_c{N_FIELDS - 1}").try_cast("int")).alias("class"))
    return flagged.select("file_name", "line_no", *typed, "valid")


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, bad lines and the first bad line (NULL when accepted)."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad_line"),
    )


def ingest_landed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected files).

    Accepted rows: load_id (rank by file name in byte order, then line),
    file_name, line_no, the 31 values and raw_loaded_at, one timestamp for
    the run.  Rejected files: file_name, data_lines, bad_lines,
    first_bad_line.  A file delivered twice counts once.
    """
    # Parsed once: both the accepted rows and the rejection report read it.
    parsed = materialize(parse_lines(lines))
    verdicts = file_verdicts(parsed)
    rejected = verdicts.where(F.col("bad_lines") > 0)
    accepted = parsed.join(verdicts.where(F.col("bad_lines") == 0).select("file_name"), "file_name", "left_semi")
    ranked = global_row_number(accepted.drop("valid"), ["file_name", "line_no"], out="load_id")
    rows = ranked.select(
        "load_id",
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *VALUE_COLUMNS,
        "class",
        F.current_timestamp().alias("raw_loaded_at"),
    )
    return rows, rejected


def read_export_csv(spark, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV export files directly: header skipped, 31 fields bound by position.

    An empty field is NULL and spaces around numbers are ignored; with the
    default FAILFAST mode a value that does not parse aborts the load.  The
    file path and the row's position in its file are kept for load-order ids.
    """
    from cardrisk.schema import EXPORT_SCHEMA

    df = (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )


def assign_row_ids(df: DataFrame, out: str = "txn_id") -> DataFrame:
    """1-based ids in file order (file path, then position in the file), and
    one load timestamp for the whole load.

    Spark reads each split of a file in order; the split start and the
    generated sequence recover the line order across splits.
    """
    ranked = global_row_number(df, ["source_file", "_block", "_seq"], out=out)
    return ranked.drop("_block", "_seq").withColumn("raw_loaded_at", F.current_timestamp())
