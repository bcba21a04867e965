"""Column type inference over raw CSV text, as one distributed aggregate.

Each trimmed cell is classified by the first rule that matches:

1. the column is named ``cpf`` (any case): TEXT for the whole column;
2. blank: no evidence;
3. ``true`` or ``false`` in any case: BOOLEAN;
4. contains ``-`` and is a valid ISO date or date-time: TIMESTAMP;
5. starts with ``0``, is longer than one character and has no ``.``: TEXT
   (codes whose leading zeros matter);
6. an integer: INTEGER if it fits 32 bits, BIGINT if 64, else NUMERIC;
7. a plain decimal number: NUMERIC;
8. anything else: TEXT.

Per column, one type stays itself; INTEGER, BIGINT and NUMERIC widen to the
widest seen; any other mix, or no evidence at all, is TEXT.  The merge is
associative and commutative, so it runs as a partial aggregate on every task
(``bit_or`` of one flag per type) and only one row per table reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT, BOOLEAN, TIMESTAMP, INTEGER, BIGINT, NUMERIC = "TEXT", "BOOLEAN", "TIMESTAMP", "INTEGER", "BIGINT", "NUMERIC"

# Bit flags of the evidence kinds.
_BOOL, _TS, _ZERO_TEXT, _INT, _BIG, _NUMINT, _NUM, _TEXT = (1 << i for i in range(8))

_ISO = (r"^\d{4}-\d{2}-\d{2}"
        r"([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$")
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+\.\d*|\.\d+|\d+)$"


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def cell_flag(s: Column) -> Column:
    """Evidence flag of one cell without the spaces around it (0 for blank); cheap tests come before patterns."""
    integer = (F.when(s.try_cast("int").isNotNull(), F.lit(_INT))
               .when(s.try_cast("bigint").isNotNull(), F.lit(_BIG)).otherwise(F.lit(_NUMINT)))
    return (
        F.when(s.isNull() | (s == ""), F.lit(0))
        .when(F.octet_length(s).isin(4, 5) & F.lower(s).isin("true", "false"), F.lit(_BOOL))
        # signs, the point and digits lie between "+" and "9"
        .when(~F.ascii(s).between(ord("+"), ord("9")), F.lit(_TEXT))
        .when(s.contains("-") & s.rlike(_ISO) & F.substring(s, 1, 10).try_cast("date").isNotNull(), F.lit(_TS))
        .when(s.startswith("0") & (F.length(s) > 1) & ~s.contains("."), F.lit(_ZERO_TEXT))
        .when(s.rlike(_INTEGER), integer)
        .when(s.rlike(_DECIMAL) & s.try_cast("double").isNotNull(), F.lit(_NUM))
        .otherwise(F.lit(_TEXT))
    )


def _merge(flags: int) -> str:
    if flags == 0:
        return TEXT
    if flags == _BOOL:
        return BOOLEAN
    if flags == _TS:
        return TIMESTAMP
    numeric = _INT | _BIG | _NUMINT | _NUM
    if flags & ~numeric:
        return TEXT
    if flags & (_NUMINT | _NUM):
        return NUMERIC
    if flags & _BIG:
        return BIGINT
    return INTEGER


def _cells(df: DataFrame, table: str) -> DataFrame:
    """(table, column position, raw text) for every cell: one row per cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.col(f"`{name}`").alias("v"))
                                for i, name in enumerate(df.columns)]))
    return df.select(cells.alias("_c")).select(F.lit(table).alias("table_name"), "_c.pos", "_c.v")


def infer_many(tables: dict[str, DataFrame], text_columns: Sequence[str] = ("cpf",)) -> dict[str, list[dict]]:
    """Inferred type, precision and scale for every column of several string tables, in one job.

    Cells are unpivoted to (table, position, value) rows so one small
    classification expression serves every column; the per-column merge is a
    ``bit_or`` with map-side partial aggregation, so only one row per column
    reaches the driver.
    """
    forced = {c.lower() for c in text_columns}
    parts = [_cells(df, name) for name, df in tables.items()]
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    # each step is a column of its own, so that it is computed once per cell
    judged = (cells.select("table_name", "pos", _strip(F.col("v")).alias("v"))
              .withColumn("flag", cell_flag(F.col("v"))))
    num = F.col("flag").isin(_NUM, _NUMINT, _INT, _BIG)
    frac = F.when(num & F.col("v").contains("."), F.length(F.substring_index("v", ".", -1))).otherwise(0)
    whole = F.when(num, F.length(F.ltrim(F.substring_index("v", ".", 1), F.lit("+-0")))).otherwise(0)
    stats = {(r["table_name"], r["pos"]): r for r in judged.groupBy("table_name", "pos").agg(
        F.bit_or("flag").alias("f"), F.max(frac).alias("s"), F.max(whole).alias("w")).collect()}
    out: dict[str, list[dict]] = {}
    for name, df in tables.items():
        entries = []
        for i, col in enumerate(df.columns):
            r = stats.get((name, i + 1))
            flags, scale, digits = (int(r["f"] or 0), int(r["s"] or 0), int(r["w"] or 0)) if r else (0, 0, 0)
            kind = TEXT if col.lower() in forced else _merge(flags)
            entries.append({"column_name": col, "column_position": i + 1, "inferred_type": kind,
                            "precision": min(38, max(1, digits + scale)), "scale": min(scale, 37)})
        out[name] = entries
    return out


def infer_types(df: DataFrame, text_columns: Sequence[str] = ("cpf",)) -> list[dict]:
    """Inferred type, and decimal precision and scale, for every column of a string table."""
    return infer_many({"t": df}, text_columns)["t"]


def spark_type(entry: dict) -> str:
    """Spark SQL type for an inferred column."""
    kind = entry["inferred_type"]
    if kind == INTEGER:
        return "int"
    if kind == BIGINT:
        return "bigint"
    if kind == NUMERIC:
        p, s = entry.get("precision", 38), entry.get("scale", 10)
        p = max(p, s + 1)
        return f"decimal({min(38, p)},{min(s, 37)})"
    if kind == BOOLEAN:
        return "boolean"
    if kind == TIMESTAMP:
        return "timestamp_ntz"
    return "string"


def schema_ddl(entries: Sequence[dict]) -> str:
    return ", ".join(f"`{e['column_name']}` {spark_type(e)}" for e in sorted(entries, key=lambda e: e["column_position"]))
