"""Keep current orders and daily store sales up to date while order exports stream in.

Order export rows arrive in any order: repeated copies, older versions after
newer ones, orders placed months before they are exported.  Each micro-batch is
upserted into the current-orders table ``<out>/orders``, which writes about as many
rows as the batch has; then the daily sales are summed up from that table and
written as the next version of ``<out>/daily``.

Both steps give the same result when a batch is repeated after a failure, so a
restart neither loses nor double counts rows.  No watermark is used: late rows
are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keelson.plans import orders
from keelson.plans.sales import daily_sales
from keelson.sources import files
from keelson.sources.tables import ORDER_COLUMNS_DDL

STORE_CHANNEL = "pos"
DAILY_SCHEMA = "sales_date date, sales_amount decimal(18,2)"


def order_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Order export rows read as a stream of Parquet files, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(ORDER_COLUMNS_DDL).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _update_daily_sales(spark: SparkSession, out_dir: str, channel: str) -> str:
    """Write the next version of the daily sales from the stored orders."""
    rows = orders.stored_versions(spark, orders.live_runs(spark, f"{out_dir}/orders"))
    target = orders.next_version(spark, f"{out_dir}/daily")
    daily_sales(rows, channel).coalesce(1).write.parquet(target)
    return target


def _in_use(spark: SparkSession, out_dir: str) -> set[str]:
    """Version folders under ``out_dir`` that the current tables are read from."""
    used = orders.live_runs(spark, f"{out_dir}/orders") + orders.complete_versions(spark, f"{out_dir}/daily")[-1:]
    return {"/".join(path.split("/")[-2:]) for path in used}


def _batch_writer(out_dir: str, channel: str) -> Callable[[DataFrame, int], None]:
    written: set[str] = set()

    def write(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        # What was replaced before this batch has had a whole micro-batch for its last readers.
        for folder in written - _in_use(spark, out_dir):
            files.delete_own(spark, f"{out_dir}/{folder}")
            written.discard(folder)
        changed = orders.upsert_orders(batch, f"{out_dir}/orders")
        if changed:
            daily = _update_daily_sales(spark, out_dir, channel)
            written.update(path.removeprefix(f"{out_dir}/") for path in (changed, daily))
    return write


def start_order_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, channel: str = STORE_CHANNEL,
                       available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that maintains current orders and daily sales under ``out_dir``.

    Replaced copies are deleted if this run wrote them; those of earlier runs stay.
    """
    writer = (stream.writeStream.foreachBatch(_batch_writer(out_dir, channel))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_orders_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order id: its latest version as of the last completed upsert."""
    return orders.current_orders_table(spark, f"{out_dir}/orders")


def daily_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily store sales as of the last completed micro-batch."""
    versions = orders.complete_versions(spark, f"{out_dir}/daily")
    return spark.read.schema(DAILY_SCHEMA).parquet(versions[-1]) if versions else spark.createDataFrame([], DAILY_SCHEMA)
