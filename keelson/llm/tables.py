"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import stored


def numbered_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """The table stored with a number for every row, and the name of that column, which no other one has."""
    name = "row_number"
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def only_rows(numbered: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose number, in its column ``row``, is in the column of that name of ``kept``.

    The numbers are gathered as bits, one a row, and sent to all tasks, so that the texts are not shuffled.
    """
    bits = stored(kept.groupBy(F.bitmap_bucket_number(row).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("bits")), "kept-rows")
    place = F.bitmap_bit_position(numbered[row])
    byte = F.substring(bits["bits"], F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    is_kept = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return numbered.join(F.broadcast(bits), (F.bitmap_bucket_number(numbered[row]) == bits["bucket"]) & is_kept, "left_semi")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def on_driver(bounded: DataFrame) -> pd.DataFrame:
    """A table of bounded size as pandas, always through Arrow: row objects would take many times the memory."""
    return bounded.toArrow().to_pandas()
