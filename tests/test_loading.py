from __future__ import annotations

import os
import tempfile

import pytest
from keelson.sources import loading
from keelson.sources.inference import infer_types


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def _types(spark, values, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"`{name}` string")
    return infer_types(df)[0]["inferred_type"]


@pytest.mark.parametrize("values,expected", [
    (["0", "-007", "2147483647"], "INTEGER"),
    (["1", "2147483648"], "BIGINT"),
    (["1", "0.5"], "NUMERIC"),
    (["9223372036854775808"], "NUMERIC"),
    (["1", "007"], "TEXT"),
    (["true", "1"], "TEXT"),
    (["2021-02-30"], "TEXT"),
    (["", None, "  "], "TEXT"),
    (["2024-01-01", "", "2024-01-01 10:00:00"], "TIMESTAMP"),
    (["TRUE", " false "], "BOOLEAN"),
    (["N/A", "??"], "TEXT"),
    (["1_000"], "TEXT"),
    (["nan"], "TEXT"),
])
def test_inference_rules(spark, values, expected):
    assert _types(spark, values) == expected


def test_cpf_is_always_text(spark):
    assert _types(spark, ["12345678901"], name="CPF") == "TEXT"


def _table(spark, warehouse, name, rows, ddl="a string, b int"):
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{warehouse}/{name}")


def test_header_must_match_exactly(spark):
    d = tempfile.mkdtemp()
    _table(spark, d, "t", [])
    for header in ("b,a", "A,b", "a"):
        path = _write(d, f"f{header.replace(',', '_')}.csv", f"{header}\nx,1\n")
        with pytest.raises(loading.LoadError):
            loading.header_checked_load(spark, path, d, "t")
    with pytest.raises(loading.LoadError):
        loading.header_checked_load(spark, _write(d, "empty.csv", ""), d, "t")
    with pytest.raises(loading.LoadError):
        loading.header_checked_load(spark, _write(d, "ok.csv", "a,b\nx,1\n"), d, "missing")
    assert spark.read.parquet(f"{d}/t").count() == 0
    assert loading.header_checked_load(spark, _write(d, "ok2.csv", "a,b\nx,1\ny,\n"), d, "t") == 2
    assert sorted(tuple(r) for r in spark.read.parquet(f"{d}/t").collect()) == [("x", 1), ("y", None)]


@pytest.mark.parametrize("loaded", [[("a", 1), ("b", 2)], [("b", 2), ("a", 1)]])
def test_resume_appends_the_rest_once(spark, loaded):
    d = tempfile.mkdtemp()
    _table(spark, d, "t", loaded)
    path = _write(d, "t.csv", "a,b\na,1\nb,2\nc,3\n")
    assert loading.resume_load(spark, path, d, "t") == (3, 1)
    assert loading.resume_load(spark, path, d, "t") == (3, 0)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{d}/t").collect()) == [("a", 1), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("loaded,text", [
    ([("a", 1), ("a", 1)], "a,b\na,1\nb,2\nc,3\n"),
    ([("a", 1), ("b", 2), ("c", 3)], "a,b\na,1\nb,2\n"),
])
def test_resume_rejects_a_wrong_prefix(spark, loaded, text):
    d = tempfile.mkdtemp()
    _table(spark, d, "t", loaded)
    path = _write(d, "t.csv", text)
    with pytest.raises(loading.LoadError):
        loading.resume_load(spark, path, d, "t")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{d}/t").collect()) == sorted(loaded)


def test_ordinal_is_file_order_across_splits(spark):
    d = tempfile.mkdtemp()
    n = 20000
    lines = ["k,v"] + [f"{(i * 7919) % n},{'x' * (i % 13)}" for i in range(n)]
    path = _write(d, "big.csv", "\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16384")
    try:
        rows = loading.scan_with_ordinal(spark, path, "k long, v string", ["k", "v"])
        assert rows.rdd.getNumPartitions() > 5
        got = [r["k"] for r in rows.orderBy("ordinal").collect()]
        ords = sorted(r["ordinal"] for r in rows.select("ordinal").collect())
    finally:
        spark.conf.set(key, before)
    assert got == [(i * 7919) % n for i in range(n)]
    assert ords == list(range(1, n + 1))


def test_create_missing_tables_leaves_existing(spark):
    d = tempfile.mkdtemp()
    _table(spark, d, "old", [("k", 1)])
    schemas = {"old": [{"column_name": "z", "column_position": 1, "inferred_type": "TEXT", "precision": 1,
                        "scale": 0}],
               "new": [{"column_name": "n", "column_position": 1, "inferred_type": "NUMERIC", "precision": 6,
                        "scale": 2}]}
    got = {r["table_name"]: (r["action"], r["column_count"]) for r in
           loading.create_missing_tables(spark, schemas, d).collect()}
    assert got == {"old": ("exists", 2), "new": ("created", 1)}
    assert spark.read.parquet(f"{d}/old").count() == 1
    assert dict(spark.read.parquet(f"{d}/new").dtypes) == {"n": "decimal(6,2)"}


def test_directory_load_stops_at_first_failure(spark):
    src = tempfile.mkdtemp()
    wh = tempfile.mkdtemp()
    _write(src, "a.csv", "id,name\n1,x\n2,y\n")
    _write(src, "b.csv", "id,amount\n1,2.50\n")
    _write(src, "c.csv", "id,flag\n1,true\n")
    first = {r["table_name"]: r["status"] for r in loading.load_directory(spark, src, wh).collect()}
    assert first == {"a": "loaded", "b": "loaded", "c": "loaded"}
    again = {r["table_name"]: (r["status"], r["rows_added"]) for r in loading.load_directory(spark, src, wh).collect()}
    assert again == {"a": ("unchanged", 0), "b": ("unchanged", 0), "c": ("unchanged", 0)}
    _write(src, "a.csv", "id,name\n1,x\n2,y\n3,z\n")
    _write(src, "b.csv", "id,amount\n9,1.00\n")
    report = [(r["table_name"], r["status"], r["rows_added"]) for r in loading.load_directory(spark, src, wh).collect()]
    assert report == [("a", "appended", 1), ("b", "failed", 0)]
    assert spark.read.parquet(f"{wh}/a").count() == 3
    assert spark.read.parquet(f"{wh}/b").count() == 1
