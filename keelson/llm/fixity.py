"""Fixity audit of web archive replicas with trees of hashes over records and offset ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.tables import stored

# A leaf covers the records that begin in one range of 2 ** 20 bytes; each level
# above joins 2 ** 8 ranges, and the last one covers files of up to 16 TiB.
LEAF_BITS, FAN_BITS, TOP = 20, 8, 3


def warc_record(url: Column, body: Column, record_id: Column) -> Column:
    """A WARC resource record as text: header lines, an empty line, the body and two line ends."""
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-record:"), record_id,
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def record_index(records: DataFrame) -> DataFrame:
    """``(file, place, offset, length, digest)`` of ``records(file, place, record)``, which lie in a file by ``place``.

    Null records take no room and are left out.  Only lengths and digests are
    shuffled, never the records.
    """
    sized = records.where("record IS NOT NULL").select(
        "file", "place", F.octet_length("record").cast("long").alias("length"),
        F.sha2(F.col("record").cast("binary"), 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("place", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return sized.select("file", "place", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest")


def hash_tree(index: DataFrame) -> DataFrame:
    """``(level, file, node, digest)``: hashes of ordered offset ranges, up to one root per file.

    A range's hash covers the offsets and hashes of what lies in it, in order.
    A node has at most 2 ** 8 children, a leaf the records of one megabyte.
    """
    def node_hash(position: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.struct(F.col(position), F.col("digest"))))
        return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[position], x["digest"])), "\n"), 256)

    level = (index.withColumn("node", F.shiftright("offset", LEAF_BITS)).groupBy("file", "node")
             .agg(node_hash("offset").alias("digest")))
    levels = [level.withColumn("level", F.lit(0))]
    for height in range(1, TOP + 1):
        level = (level.withColumnRenamed("node", "child").withColumn("node", F.shiftright("child", FAN_BITS))
                 .groupBy("file", "node").agg(node_hash("child").alias("digest")))
        levels.append(level.withColumn("level", F.lit(height)))
    return reduce(DataFrame.unionByName, levels).select("level", "file", "node", "digest")


def differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose digest differs between two tables, or that only one of them has."""
    a = first.select(*keys, F.struct(*[c for c in first.columns if c not in keys]).alias("first"))
    b = second.select(*keys, F.struct(*[c for c in second.columns if c not in keys]).alias("second"))
    return a.join(b, keys, "full").where(~F.col("first.digest").eqNullSafe(F.col("second.digest")))


def fixity_audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas of an archive differ, record by record.

    Both are tables ``(file, place, record)``.  The roots of their hash trees are
    compared, then only the ranges below roots and nodes that differ, and at last
    the records there, matched by their place: a lost or shortened record moves all
    later ones, which are still intact.  Returns file, offset (in the first replica
    if the record is there), finding (``changed``, ``missing in
    first``, ``missing in second``), and each side's length and digest.  Replicas
    that agree, empty ones included, give no rows.
    """
    indexes = [stored(record_index(r), "record-index") for r in (first, second)]
    trees = [stored(hash_tree(i), "hash-tree") for i in indexes]
    suspects = None
    for level in range(TOP, -1, -1):
        nodes = [t.where(F.col("level") == level).drop("level") for t in trees]
        if suspects is not None:
            nodes = [n.withColumn("parent", F.shiftright("node", FAN_BITS))
                     .join(suspects.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi").drop("parent") for n in nodes]
        suspects = differing(*nodes, ["file", "node"]).select("file", "node")
    suspects = stored(suspects, "suspect-ranges")
    records = [i.withColumn("node", F.shiftright("offset", LEAF_BITS)).join(suspects, ["file", "node"], "left_semi").drop("node")
               .withColumn("place", F.coalesce(F.col("place").cast("string"), F.lit(""))) for i in indexes]
    # Records may share a place: equal ones are paired first, then the others in their order.
    same = ["file", "place", "digest", "copy"]
    copies = [r.withColumn("copy", F.row_number().over(Window.partitionBy(*same[:3]).orderBy("offset"))) for r in records]
    records = [a.join(b.select(*same), same, "left_anti").withColumn("copy", F.row_number().over(
        Window.partitionBy("file", "place").orderBy("offset"))) for a, b in (copies, copies[::-1])]
    finding = (F.when(F.col("first").isNull(), "missing in first").when(F.col("second").isNull(), "missing in second")
               .otherwise("changed"))
    return differing(*records, ["file", "place", "copy"]).select(
        "file", F.coalesce("first.offset", "second.offset").alias("offset"), finding.alias("finding"), F.col("first.length").alias("first_length"),
        F.col("second.length").alias("second_length"), F.col("first.digest").alias("first_digest"),
        F.col("second.digest").alias("second_digest"))
