"""Loading raw CSV files into typed Parquet tables, resumably.

A *table* is a Parquet folder ``<warehouse>/<name>``.  Loads are append-only
and each one is a single Spark write, so it lands all or nothing through the
output committer.  A load is resumable: when a table already holds the first
*n* rows of its file, only rows *n + 1 ..* are appended, after checking that
the table really holds exactly that prefix.  The job assumes a single writer
per table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.joins import same_rows
from keelson.sources import files
from keelson.sources.csv_io import csv_file_paths, read_header, scan_csv, scan_csv_strings
from keelson.sources.inference import infer_many, infer_types, schema_ddl
from keelson.sources.records import has_line_breaks


log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A file was rejected; the target table is left unchanged."""


# ---------------------------------------------------------------- positions in a file

def file_ordinal(df: DataFrame, name: str = "ordinal") -> DataFrame:
    """Number rows 1..N by their position in their file, whatever the read splits.

    ``df`` must come straight from a scan with ``file_path`` and
    ``file_block_start`` (see ``scan_csv(..., with_metadata=True)``).  Each
    split is read by one task in file order, so a row's index inside its split
    is its ``monotonically_increasing_id`` minus the split's smallest one; the
    rows of earlier splits of the same file are added from a small per-split
    count table.  Multi-line scans give that index themselves, as ``place``.
    """
    tagged = df.withColumnRenamed("place", "_mid") if "place" in df.columns else df.withColumn("_mid", F.monotonically_increasing_id())
    blocks = tagged.groupBy("file_path", "file_block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = tagged.join(offsets, ["file_path", "file_block_start"])
    return out.withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")) \
        .drop("_mid", "_first", "_before")


def scan_with_ordinal(spark: SparkSession, path: str, schema: str, columns: Sequence[str]) -> DataFrame:
    """A CSV file read with a declared schema plus its 1-based row ordinal."""
    rows = scan_csv(spark, path, schema, with_metadata=True, multi_line=has_line_breaks(spark, path))
    return file_ordinal(rows).select("ordinal", *columns)


# ---------------------------------------------------------------- schemas and tables

def infer_csv_schema(spark: SparkSession, path: str, text_columns: Sequence[str] = ("cpf",)) -> list[dict]:
    """Inferred column types of one CSV file from a full scan of its values."""
    header = read_header(spark, path)
    if header is None:
        raise LoadError(f"{path} is empty")
    return infer_types(scan_csv_strings(spark, path, header, has_line_breaks(spark, path)), text_columns)


def infer_files(spark: SparkSession, paths: Sequence[tuple[str, str]],
                text_columns: Sequence[str] = ("cpf",)) -> dict[str, list[dict]]:
    """Inferred schemas of several CSV files (table name, path) from one scan of all of them."""
    tables = {}
    for table, path in paths:
        header = read_header(spark, path)
        if header is None:
            raise LoadError(f"{path} is empty")
        tables[table] = scan_csv_strings(spark, path, header, has_line_breaks(spark, path))
    return infer_many(tables, text_columns)


def infer_readable(spark: SparkSession, paths: Sequence[tuple[str, str]],
                   text_columns: Sequence[str] = ("cpf",)) -> dict[str, list[dict]]:
    """Like ``infer_files``, without the files that are empty or broken."""
    filled = [(table, path) for table, path in paths if read_header(spark, path) is not None]
    if not filled:
        return {}
    try:
        return infer_files(spark, filled, text_columns)
    except (PySparkException, Py4JJavaError) as err:
        if len(filled) == 1:
            log.warning("no types for %s: %s", filled[0][1], err)
            return {}
        return {table: entries for one in filled for table, entries in infer_readable(spark, [one], text_columns).items()}


def infer_directory(spark: SparkSession, folder: str, schema_path: str | None = None,
                    text_columns: Sequence[str] = ("cpf",)) -> DataFrame:
    """Inferred type of every column of every CSV file in ``folder``; saved when ``schema_path`` is given."""
    schemas = infer_files(spark, csv_file_paths(spark, folder), text_columns)
    if schema_path:
        save_schemas(spark, schemas, schema_path)
    return schemas_frame(spark, schemas).select("table_name", "column_name", "column_position", "inferred_type")


def schemas_frame(spark: SparkSession, schemas: dict[str, list[dict]]) -> DataFrame:
    rows = [(t, e["column_name"], e["column_position"], e["inferred_type"], e["precision"], e["scale"])
            for t, entries in schemas.items() for e in entries]
    return spark.createDataFrame(rows, "table_name string, column_name string, column_position int, "
                                       "inferred_type string, precision int, scale int")


def save_schemas(spark: SparkSession, schemas: dict[str, list[dict]], path: str) -> None:
    """Persist inferred schemas so later loads reuse them instead of inferring again."""
    schemas_frame(spark, schemas).coalesce(1).write.mode("overwrite").parquet(path)


def load_schemas(spark: SparkSession, path: str) -> dict[str, list[dict]] | None:
    if not files.exists(spark, path):
        return None
    out: dict[str, list[dict]] = {}
    for r in spark.read.parquet(path).collect():
        out.setdefault(r["table_name"], []).append(r.asDict())
    return out


def table_exists(spark: SparkSession, warehouse: str, table: str) -> bool:
    return files.exists(spark, f"{warehouse}/{table}")


def create_missing_tables(spark: SparkSession, schemas: dict[str, list[dict]], warehouse: str) -> DataFrame:
    """Create an empty table for every schema without a table; leave existing tables untouched."""
    report = []
    for table, entries in schemas.items():
        path = f"{warehouse}/{table}"
        if files.exists(spark, path):
            report.append((table, "exists", len(spark.read.parquet(path).columns)))
            continue
        ddl = schema_ddl(entries)
        spark.createDataFrame([], ddl).write.mode("errorifexists").parquet(path)
        report.append((table, "created", len(entries)))
    return spark.createDataFrame(report, "table_name string, action string, column_count int")


# ---------------------------------------------------------------- loads

def _target(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    path = f"{warehouse}/{table}"
    if not files.exists(spark, path):
        raise LoadError(f"table {table} does not exist")
    return spark.read.parquet(path)


def _schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def header_checked_load(spark: SparkSession, path: str, warehouse: str, table: str) -> int:
    """Load a CSV file into an existing empty table whose columns equal the header exactly.

    Rejects an empty file, a missing table, a non-empty table and any header
    differing in a name, letter case or order -- all before writing.  Returns
    the number of rows loaded.  Quoted text may hold line breaks.
    """
    header = read_header(spark, path)
    if header is None:
        raise LoadError(f"{path} is empty")
    target = _target(spark, warehouse, table)
    if header != target.columns:
        raise LoadError(f"header {header} does not match table columns {target.columns}")
    if not target.limit(1).isEmpty():
        raise LoadError(f"table {table} is not empty; resume the load instead")
    rows = scan_csv(spark, path, _schema_of(target), multi_line=has_line_breaks(spark, path))
    rows.write.mode("append").parquet(f"{warehouse}/{table}")
    # the table was empty, so its rows are those of the file, which need not be read again
    return spark.read.parquet(f"{warehouse}/{table}").count()


def resume_load(spark: SparkSession, path: str, warehouse: str, table: str) -> tuple[int, int]:
    """Append the rows of a file that follow the prefix already in the table.

    With *n* rows in the table the file must have at least *n* rows and its
    first *n* rows must equal the table as a multiset (nulls equal, repeats
    counted, order ignored); otherwise nothing is written.  Returns
    ``(rows_in_file, rows_added)``.  Running it again adds nothing.
    """
    header = read_header(spark, path)
    if header is None:
        raise LoadError(f"{path} is empty")
    target = _target(spark, warehouse, table)
    if header != target.columns:
        raise LoadError(f"header {header} does not match table columns {target.columns}")
    cols = target.columns
    rows = scan_with_ordinal(spark, path, _schema_of(target), cols)
    n = target.count()
    total = rows.count()
    if total < n:
        raise LoadError(f"{path} has {total} rows but table {table} already holds {n}")
    prefix = rows.filter(F.col("ordinal") <= n).select(*cols)
    if not same_rows(prefix, target):
        raise LoadError(f"table {table} does not hold the first {n} rows of {path}")
    rest = rows.filter(F.col("ordinal") > n).orderBy("ordinal").select(*cols)
    if total > n:
        rest.write.mode("append").parquet(f"{warehouse}/{table}")
    return total, total - n


def load_directory(spark: SparkSession, folder: str, warehouse: str, schema_path: str | None = None,
                   text_columns: Sequence[str] = ("cpf",)) -> DataFrame:
    """Load every CSV file of ``folder`` into ``warehouse``, in file-name order.

    Infers and saves the schemas that are not saved yet, creates missing tables, then
    loads each file fully into an empty table or resumes a non-empty one.  The
    first failing file stops the job; earlier tables stay loaded and later
    files are not touched.  A file whose types can't be inferred, such as an empty
    one, fails when its turn comes.  Returns one report row per file attempted.
    """
    schema_path = schema_path or f"{warehouse}/_inferred_schemas"
    paths = csv_file_paths(spark, folder)
    schemas = load_schemas(spark, schema_path) or {}
    if fresh := infer_readable(spark, [p for p in paths if p[0] not in schemas], text_columns):
        schemas |= fresh
        save_schemas(spark, schemas, schema_path)
    create_missing_tables(spark, {t: e for t, e in schemas.items() if any(t == p for p, _ in paths)}, warehouse)
    report = []
    for table, path in paths:
        try:
            target = _target(spark, warehouse, table)
            if target.limit(1).isEmpty():
                n = header_checked_load(spark, path, warehouse, table)
                status, in_file, added = "loaded", n, n
            else:
                in_file, added = resume_load(spark, path, warehouse, table)
                status = "appended" if added else "unchanged"
            report.append((table, status, in_file, added, spark.read.parquet(f"{warehouse}/{table}").count()))
        except (LoadError, FileNotFoundError, PySparkException, Py4JJavaError) as err:
            rows_now = spark.read.parquet(f"{warehouse}/{table}").count() if table_exists(spark, warehouse, table) else None
            report.append((table, "failed", None, 0, rows_now))
            log.warning("load of %s stopped: %s", table, err)
            break
    return spark.createDataFrame(report, "table_name string, status string, rows_in_file bigint, "
                                         "rows_added bigint, rows_in_table bigint")


def loaded_content(spark: SparkSession, report: DataFrame, warehouse: str) -> DataFrame:
    """A load report with totals that show whether texts and times came through.

    ``line_feeds`` counts those in all text columns of the table, ``clock_seconds``
    adds up the whole seconds since midnight of all its timestamps.
    """
    rows = []
    for r in report.collect():
        totals = (0, 0)
        if table_exists(spark, warehouse, r["table_name"]):
            table = spark.read.parquet(f"{warehouse}/{r['table_name']}")
            zero = F.lit(0).cast("bigint")
            feeds, seconds = zero, zero
            for name, kind in table.dtypes:
                value = F.col(f"`{name}`")
                if kind == "string":
                    feeds += F.coalesce(F.length(value) - F.length(F.translate(value, "\n", "")), zero)
                elif kind == "timestamp_ntz":
                    seconds += F.coalesce(F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value), zero)
            totals = tuple(table.agg(F.coalesce(F.sum(feeds), zero), F.coalesce(F.sum(seconds), zero)).first())
        rows.append((r["table_name"], r["status"], r["rows_in_table"] or 0, *totals))
    return spark.createDataFrame(rows, "table_name string, status string, rows_in_table bigint, line_feeds bigint, clock_seconds bigint")


# ---------------------------------------------------------------- merges

def insert_if_absent(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``, one per key.

    Existing keys win even when values differ; repeated batch rows are copies.
    Appending the result and running again yields nothing new.
    """
    fresh = batch.join(target.select(key), key, "left_anti")
    return fresh.dropDuplicates([key]).select(*target.columns)


def merged_insert_if_absent(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The target after an insert-if-absent merge of ``batch``."""
    return target.unionByName(insert_if_absent(batch, target, key))
