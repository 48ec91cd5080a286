"""Parsing raw CSV export lines into typed readings.

Each export file is stored as lines ``(file_name, line_no, line)``; line 1
is a header of display names, whose order and spelling vary per file.  The
parse is pure Spark SQL:

* a file uploaded twice counts once (lines are deduplicated on
  ``(file_name, line_no)``);
* one leading byte-order mark is removed from the header and one trailing
  carriage return from every line;
* fields split on commas outside double quotes; quotes are removed;
* each file's header becomes a small map ``column -> field index`` through
  the channel dictionary; data lines are joined to their file's map, so a
  large file is spread over tasks like any other rows;
* empty, ``NA``, ``nan`` and ``NaN`` fields are NULL; numbers need a dot
  decimal (``72,5`` is NULL); times are ``yyyy-MM-dd HH:mm:ss`` or
  ``yyyy-MM-ddTHH:mm:ss.SSS``.

Data lines with fewer than two fields or no batch are quarantined with
their file, line number and text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.operators.positions import rank_in_blocks
from lotscope.schema import BATCH, DOUBLE_COLUMNS, STEP, TS
from lotscope.session import materialize

# A field after its comma.  Quotes enclose a field only if they stand at both its ends; inside they are doubled.
FIELD = r',("[^"]*(?:""[^"]*)*"(?=,|$)|[^,]*)'
# Field texts that mean "no value".
MISSING_TOKENS = ("", "NA", "nan", "NaN")
# A number with a dot decimal, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Accepted time layouts, yyyy-MM-dd HH:mm:ss and yyyy-MM-ddTHH:mm:ss.SSS, as
# patterns whose groups are year, month, day, hour, minute, second, millis.
TIME_PATTERNS = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})()$",
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})$",
)

PARSED_COLUMNS = ("file_name", "line_no", BATCH, STEP, TS) + DOUBLE_COLUMNS
TEXT_COLUMNS = (BATCH, STEP)


@dataclass
class ParsedExports:
    """Typed readings and the quarantined lines of a set of export files."""

    readings: DataFrame
    rejected: DataFrame


def _clean_line() -> Column:
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\uFEFF", "")).otherwise(text)


def _unquote(field: Column) -> Column:
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, 2, 1_000_000_000)
    inner = F.regexp_replace(F.regexp_replace(inner, '"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(lines: DataFrame) -> DataFrame:
    """Lines deduplicated, cleaned and split into unquoted fields."""
    dedup = lines.dropDuplicates(["file_name", "line_no"])
    text = _clean_line()
    return dedup.select(
        "file_name", "line_no", text.alias("text"),
        F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1), _unquote).alias("fields"))


def header_maps(fields: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per file: a map from column name to 1-based field index, through the
    channel dictionary; ignored columns are left out."""
    heads = (fields.filter(F.col("line_no") == 1)
             .select("file_name", F.posexplode("fields").alias("idx", "header")))
    named = heads.join(
        F.broadcast(dictionary.filter(F.col("role") != "ignored")
                    .filter(F.col("channel").isNotNull()).select("header", "channel")),
        "header")
    first = named.groupBy("file_name", "channel").agg(F.min("idx").alias("idx"))
    return first.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", (F.col("idx") + 1).alias("i"))))
        .alias("cols"))


def _raw_fields(names: list[str]) -> Column:
    """The fields of the named columns in this line, as one array computed
    once per line: NULL where the file has no such column, the line is
    short, or the field is a missing-value token."""
    def lookup(name: Column) -> Column:
        raw = F.try_element_at(F.col("fields"), F.try_element_at(F.col("cols"), name))
        return F.when(raw.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(raw)
    return F.transform(F.array(*[F.lit(n) for n in names]), lookup)


def _number(v: Column) -> Column:
    return F.when(v.rlike(NUMBER_PATTERN), v.cast("double"))


def _time(v: Column) -> Column:
    """Zone-less time of a field, built from its digits, so the session time
    zone (and its daylight-saving gaps) plays no part; impossible dates give
    NULL."""
    parsed = []
    for pattern in TIME_PATTERNS:
        part = [F.regexp_extract(v, pattern, i).try_cast("int") for i in range(1, 7)]
        millis = F.coalesce(F.regexp_extract(v, pattern, 7).try_cast("int"), F.lit(0))
        seconds = (part[5] + millis / F.lit(1000)).cast("decimal(8,6)")
        stamp = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], seconds)
        parsed.append(F.when(v.rlike(pattern), stamp))
    return F.coalesce(*parsed)


def parse_exports(lines: DataFrame, dictionary: DataFrame) -> ParsedExports:
    """Parse export lines into readings plus rejected lines.

    The raw fields are looked up once per line, as one array; typing reads
    its elements, so no lookup is repeated per use."""
    fields = split_fields(lines)
    maps = header_maps(fields, dictionary)
    data = fields.filter(F.col("line_no") > 1).join(maps, "file_name", "left")
    targets = [*TEXT_COLUMNS, TS, *DOUBLE_COLUMNS]
    raw = data.select("file_name", "line_no", "text", F.size("fields").alias("__nf"),
                      _raw_fields(targets).alias("__raw"))
    field = {c: F.col("__raw")[i] for i, c in enumerate(targets)}
    typed = raw.select(
        "file_name", "line_no", "text", "__nf", *[field[c].alias(c) for c in TEXT_COLUMNS],
        _time(field[TS]).alias(TS), *[_number(field[c]).alias(c) for c in DOUBLE_COLUMNS])
    ok = (F.col("__nf") >= 2) & F.col(BATCH).isNotNull()
    readings = typed.filter(ok).select(*PARSED_COLUMNS)
    rejected = typed.filter(~ok).select("file_name", "line_no", F.col("text").alias("line"))
    return ParsedExports(readings, rejected)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of the CSV export files under
    ``path`` (a folder or a glob), for :func:`parse_exports`.

    Spark splits a large file over tasks.  A line's number is its place in
    its split plus the number of lines in the file's earlier splits.  A
    byte-order mark is not part of the first line."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
    numbered = rank_in_blocks(materialize(lines, "export-lines"), ["path"], "split", "row", name="before")
    return numbered.select("file_name", (F.col("before") + 1).alias("line_no"), "line")
