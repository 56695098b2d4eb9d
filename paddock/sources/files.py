"""File sources and sinks: raw extracts, folder listings, Parquet snapshots
and schema exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.storage import TEXT_FILES


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a cell of the CSV may hold a line break: some line then has an odd
    number of quotes.  Files without such cells can be split over tasks."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _quoted_csv(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrameReader:
    """Reads headered CSV in its usual dialect: quotes within quotes are doubled, and
    a backslash is a character like any other."""
    multiline = _breaks_lines(spark, path) if multiline is None else multiline
    return spark.read.options(header=True, escape='"', multiLine=multiline)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with inferred column types (one extra pass over the
    file).  Loads and profiles use :func:`read_csv_exact`."""
    return _quoted_csv(spark, path).csv(path, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A headered CSV read with a given schema; cells that do not parse
    become NULL (permissive mode), and no inference pass runs."""
    return _quoted_csv(spark, path).schema(schema).option("mode", "PERMISSIVE").csv(path)


def read_csv_exact(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """Every cell of a headered CSV as text, exactly as written: commas, doubled
    quotes, line breaks inside quotes and outer spaces are kept.  Empty cells, quoted
    or not, are NULL.

    A record with more or fewer cells than the header fails the job, as does a part
    file with another header.  A file with line breaks in its cells is read by one task,
    any other is split; ``multiline`` says which it is where the caller knows, and saves
    the search for such cells.
    """
    reader = _quoted_csv(spark, path, multiline).options(mode="FAILFAST", enforceSchema=False, columnPruning=False)
    df = reader.csv(path)
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def stage_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Copies a CSV, cell by cell as text, into the new Parquet folder ``target`` and
    returns that copy.  The CSV is parsed and checked once, however often the copy is
    read, and a bad record is found before anything else is written."""
    read_csv_exact(spark, path).write.parquet(target, compression="zstd")
    return spark.read.parquet(target)


def read_extract(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The raw extract ``<folder>/<name>.<fmt>``; all cells of a CSV are text."""
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_exact(spark, path)
    raise ValueError(f"unsupported extract format {fmt!r}")


def read_folder_tables(spark: SparkSession, folder: str, fmt: str = "csv") -> dict[str, DataFrame]:
    """Every table file of a folder as its own DataFrame, named by the text
    before the first dot of its file name; CSV files are read with inferred
    types, as an exploratory scan would."""
    out = {}
    for name, path in list_table_entries(spark, folder, f".{fmt}"):
        out[name] = (read_csv_inferred(spark, path) if fmt == "csv"
                     else spark.read.format(fmt).load(path))
    return out


def write_snapshot(df: DataFrame, path: str, files: dict[str, str] = TEXT_FILES) -> None:
    """Replaces the Parquet export at ``path`` with the whole frame; ``files`` are the
    Parquet settings."""
    df.write.mode("overwrite").options(**files).parquet(path)


def describe_columns(spark: SparkSession, df: DataFrame, view: str) -> DataFrame:
    """``(col_name, data_type, comment)`` of a frame, through a temporary
    view and ``DESCRIBE``, as a catalog user would see them."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"DESCRIBE TABLE `{view}`").select("col_name", "data_type", "comment")


def export_schema_csv(spark: SparkSession, df: DataFrame, view: str, path: str) -> DataFrame:
    """Writes ``(col_name, data_type, comment)`` of ``df`` as a headered CSV
    at ``path`` and returns those rows."""
    described = describe_columns(spark, df, view)
    described.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return described


def list_table_entries(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[tuple[str, str]]:
    """``(table_name, path)`` of every table stored directly in ``folder``,
    as a single file or as a folder of part files, where ``table_name`` is
    the entry's name before the first dot.  Only file metadata is listed; the
    list has one element per table."""
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}").load(folder).select("path"))
    entry = F.regexp_extract("path", rf"^(.*?\Q{base}\E/+[^/]+)", 1)
    name = F.substring_index(F.substring_index(entry, "/", -1), ".", 1)
    if files.isEmpty():
        return []
    rows = files.select(name.alias("table_name"), entry.alias("entry")).distinct().collect()
    return sorted((r.table_name, r.entry) for r in rows)
