"""Text sources and sinks: tab- and comma-separated tables with a header.

Files of many runs are read together and columns are bound by name, whatever their order in each
file. One job reads all header lines; then one scan for each number of columns reads the rows as
lists of fields, and the header's places pick the fields. Text comes back as it was: an empty text
is quoted and a missing value isn't, and quotes, tabs and line breaks inside a text are kept. As a
line break in a text can't be told from the end of a row in the middle of a file, a file is read by
one task; large runs are written as several files. Older training extracts spell the precursor id
``PRECUSOR_ID`` and repeat ``FEATURE_ID``; the first of equal names counts.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import run_name
from diaspark.sources.tables import nan_as_null

# Column names of older extracts and the names used here.
LEGACY_NAMES = {"precusor_id": "precursor_id"}

# How a text field is quoted, and how missing values and empty texts are told apart.
QUOTING = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
WRITTEN = QUOTING | {"header": "true", "nullValue": "", "emptyValue": '""'}
NO_TEXT = "\0"  # nothing that is read equals it, so only a missing field is null
READ = QUOTING | {"header": "true", "multiLine": "true", "nullValue": NO_TEXT, "emptyValue": "", "columnNameOfCorruptRecord": "malformed"}


def write_tsv(df: DataFrame, path: str, partition_by: str | None = None, max_rows: int = 2_000_000) -> None:
    """Tab-separated files of at most ``max_rows`` rows, in a folder for each value of ``partition_by``."""
    w = df.write.mode("overwrite").options(sep="\t", maxRecordsPerFile=max_rows, **WRITTEN)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**WRITTEN).csv(path)


def header_lines(spark: SparkSession, paths: str | list[str], pattern: str = "*") -> list[tuple[str, str]]:
    """``(quoted path, first line)`` of every file, in the order of their names, by one job."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(paths)
    at_start = lines.select("_metadata.file_path", "_metadata.file_block_start", "value", F.monotonically_increasing_id().alias("place")).where("file_block_start = 0")
    return sorted(tuple(r) for r in at_start.groupBy("file_path").agg(F.min_by("value", "place")).collect())


def column_names(line: str, sep: str) -> list[str]:
    """The names in a header line, in lower case and in the spelling used here."""
    names = next(csv.reader([line.removeprefix("\ufeff").rstrip("\r")], delimiter=sep))
    return [LEGACY_NAMES.get(n.strip().lower(), n.strip().lower()) for n in names]


def read_fields(spark: SparkSession, headers: dict[str, list[str]], names: list[str], sep: str) -> DataFrame:
    """``names`` as text from all files of ``headers`` (the column names of each file), with
    ``file_path`` and ``malformed``: the row's text if it has another number of fields than its
    header. A name that a file lacks is null there."""
    by_width = defaultdict(list)
    for path, own in headers.items():
        by_width[len(own)].append((path, unquote(path), [own.index(n) + 1 if n in own else 0 for n in names]))
    scans = []
    for width, files in by_width.items():
        fields = [f"c{i}" for i in range(width)]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, "malformed"]])
        literal = [re.sub(r"([][{}*?\\])", r"\\\1", path) for _, path, _ in files]  # names may hold signs of patterns
        rows = spark.read.schema(schema).options(sep=sep, **READ).csv(literal)
        places = spark.createDataFrame(files, "quoted_path string, file_path string, places array<int>")
        rows = rows.select("malformed", F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("quoted_path")).join(per_run(places), "quoted_path")
        field = lambda i: F.when(F.col("places")[i] > 0, F.col("fields")[F.col("places")[i] - 1])
        scans.append(rows.select("file_path", "malformed", *(field(i).alias(n) for i, n in enumerate(names))))
    return reduce(DataFrame.unionByName, scans)


def read_stacked(spark: SparkSession, paths: str | list[str], sep: str = ",", tag: str = "file_id") -> DataFrame:
    """Stack text extracts by column name, keeping the columns common to all files and
    tagging each row with its file's stem. All columns are text."""
    headers = {path: column_names(line, sep) for path, line in header_lines(spark, paths)}
    first, *others = headers.values()
    common = [n for n in dict.fromkeys(first) if all(n in o for o in others)]
    rows = read_fields(spark, headers, common, sep)
    return rows.select(*common, *([] if tag in common else [run_name("file_path").alias(tag)]))


def read_typed(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*", sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """All files below ``folder`` as one table of the declared ``schema``, and what was left out.

    A file that lacks a column is rejected as a whole, and a row is left out if a value doesn't fit
    its column's type or if its number of fields is wrong. The second table names them:
    ``file_path``, ``reason``, and ``fields``, the row's text by column (null for a whole file)."""
    names = schema.fieldNames()
    headers = {path: column_names(line, sep) for path, line in header_lines(spark, folder, pattern)}
    lacking = {path: [n for n in names if n not in own] for path, own in headers.items()}
    rejected = [(unquote(path), f"the file lacks {', '.join(gone)}", None) for path, gone in lacking.items() if gone]
    left_out = spark.createDataFrame(rejected, "file_path string, reason string, fields map<string,string>")
    whole = {path: own for path, own in headers.items() if not lacking[path]}
    if not whole:
        return spark.createDataFrame([], schema), left_out
    rows = read_fields(spark, whole, names, sep)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}
    misfits = [F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}")) for f in schema]
    reason = F.coalesce(F.when(F.col("malformed").isNotNull(), F.lit("wrong number of fields")), *misfits)
    checked = rows.withColumn("reason", reason)
    good = nan_as_null(checked.where("reason IS NULL").select(*(c.alias(n) for n, c in typed.items())))
    fields = F.create_map(*(x for n in names for x in (F.lit(n), F.col(n))))
    return good, left_out.unionByName(checked.where("reason IS NOT NULL").select("file_path", "reason", fields.alias("fields")))


def read_isolation_windows(spark: SparkSession, path: str) -> DataFrame:
    """Isolation windows from a tab-separated file with a header (header names may carry
    trailing blanks): one row per window with ``window_index`` in file order. The file is
    an instrument method of a few dozen lines, so numbering it in one window is fine."""
    raw = spark.read.option("sep", "\t").option("header", True).csv(path)
    start, end = raw.columns[0], raw.columns[1]
    return raw.select(
        F.monotonically_increasing_id().alias("_pos"),
        F.col(f"`{start}`").cast("double").alias("window_start"),
        F.col(f"`{end}`").cast("double").alias("window_end"),
    ).select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("window_index"), "window_start", "window_end"
    )
