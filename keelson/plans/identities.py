"""Customer records that belong to one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.components import connected_components


def merged_identities(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(record, person, record_count)`` of customer records, the first two as structs of ``keys``.

    Records sharing the digits of ``tax_id`` or ``phone``, or the ``email``
    regardless of case and outer spaces, are one person's, directly or over
    others; empty values link nobody.  The person is its smallest record.
    Each record is linked to the smallest one with the same value, never to all
    of them, so a value shared by very many records costs one link for each.
    """
    record = F.struct(*keys)
    values = F.array(
        F.struct(F.lit("tax_id").alias("kind"), F.regexp_replace("tax_id", "[^0-9]", "").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")))
    named = records.select(record.alias("a"), F.inline(values)).filter(F.col("value") != "")
    links = named.join(named.groupBy("kind", "value").agg(F.min("a").alias("b")), ["kind", "value"]).select("a", "b")
    groups = connected_components(links).withColumnsRenamed({"node": "record", "component": "person"})
    sizes = groups.groupBy("person").agg(F.count(F.lit(1)).alias("record_count"))
    return (records.select(record.alias("record")).join(groups.join(sizes, "person"), "record", "left")
            .select("record", F.coalesce("person", "record").alias("person"),
                    F.coalesce("record_count", F.lit(1)).cast("long").alias("record_count")))
