"""File sources and sinks: JSON lines, CSV/TSV and Parquet.

Readers take a declared schema wherever one is known; inference costs an
extra pass over the data and is opt-in. Writers replace earlier output
(``overwrite``) so a rerun never mixes old and new files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    mode: str = "PERMISSIVE",
    date_format: str | None = None,
    allow_single_quotes: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read JSON lines.

    Without a schema the types are inferred (one extra scan). ``mode``:
    'PERMISSIVE' turns malformed lines and misfit fields into nulls,
    'FAILFAST' fails the read on the first malformed line. Field names match
    the schema case-insensitively.
    """
    reader = spark.read.options(**(options or {})).option("mode", mode)
    reader = reader.option("allowSingleQuotes", str(allow_single_quotes).lower())
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: str, strict: bool = False, date_format: str | None = None
) -> DataFrame:
    """Read JSON objects, one row for each line of text.

    Names match those of ``schema`` whatever their case; the exact name wins where a
    line has several. A line that is no object (an array, a blank line, broken
    text) gives a row of nulls, or fails the read if ``strict``; so does a value that
    does not fit its type.
    """
    fields = spark.createDataFrame([], schema).schema
    lines = spark.read.text(path)
    names = {f.name.lower() for f in fields}
    # The spellings in use: at most a few for each field of the schema.
    keys = lines.select(F.explode(F.json_object_keys("value")).alias("key")).distinct()
    keys = keys.where(F.lower("key").isin(*names))
    spelled = sorted({r.key for r in keys.toLocalIterator()} | set(fields.names))
    wide = T.StructType([T.StructField(s, f.dataType) for s in spelled for f in fields if f.name.lower() == s.lower()])
    options = {"mode": "FAILFAST" if strict else "PERMISSIVE"} | ({"dateFormat": date_format} if date_format else {})
    is_object = F.col("value").rlike(r"^\s*\{")
    no_object = F.raise_error(F.lit("a line is not a JSON object")).cast("string") if strict else F.lit(None)
    # Numbered names keep spellings apart where Spark ignores case.
    parsed = F.from_json(F.when(is_object, F.col("value")).otherwise(no_object), wide, options)
    places = {f.name: sorted((s != f.name, i) for i, s in enumerate(spelled) if s.lower() == f.name.lower()) for f in fields}
    numbered = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(wide)])
    rows = lines.select(parsed.cast(numbered).alias("row"))
    return rows.select(*[F.coalesce(*[F.col(f"row.c{i}") for _, i in places[f.name]]).alias(f.name) for f in fields])


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines, replacing earlier output; null fields are omitted."""
    df.write.mode(mode).json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    null_value: str = "",
    date_format: str | None = None,
    infer_schema: bool = False,
    mode: str = "PERMISSIVE",
    missing_ok: bool = False,
    multi_line: bool = False,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV or TSV, with quotes doubled inside quoted values.

    With ``schema`` the columns are taken by position. ``missing_ok`` turns a
    missing path into an empty table of ``schema``; every other failure still
    raises. ``multi_line`` is needed where values hold line breaks. Spark then reads
    each file in one task, so such files should be of bounded size. Lines end in
    ``line_sep`` and nothing else.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("mode", mode)
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("lineSep", line_sep)
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    try:
        return reader.csv(path)
    except AnalysisException as err:
        if missing_ok and schema is not None and err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    mode: str = "overwrite",
    null_value: str = "",
    rows_per_file: int | None = None,
) -> None:
    """Write delimited text with a header line per file; nulls become ``null_value``.

    Leading and trailing spaces of values are kept (Spark trims them on write
    by default). Empty values are quoted; a ``null_value`` of its own tells nulls from
    them on reading. ``rows_per_file`` bounds files that are read with ``multi_line``.
    """
    (
        df.write.mode(mode)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("maxRecordsPerFile", str(rows_per_file or 0))
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write Parquet, optionally spread evenly over exactly ``files`` files.

    ``repartition(n)`` deals rows round-robin, so file sizes differ by at most
    one batch of rows; adaptive execution never merges a requested count.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
