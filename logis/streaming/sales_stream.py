"""Streaming sales jobs: continuous cleaning, per-day counts and removal of repeated lines.

Each job reads the raw sales lines as a file stream, checkpoints its progress (and state) in
its own folder, and writes to a sink that gives exactly-once results across restarts:

* cleaning appends to a parquet file sink (its commit log makes each batch land once);
* day counts keep their running totals in the state store and write the days that a batch changed
  to a folder named after the batch, so a replayed batch replaces its own rows;
* de-duplication keeps a digest of every seen line in the state store and appends first sightings.

``trigger_once`` runs the stream over what is available and stops (the default here), which
is also how a scheduled incremental run uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logis.plans.sales import clean_sales
from logis.schemas import SALES_LINE_COLUMNS


def read_lines_stream(spark: SparkSession, path: str, schema: StructType,
                      bytes_per_batch: int = 64 << 30) -> DataFrame:
    """Raw sales lines as a stream over the parquet files of ``path``, in batches of bounded size."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def _run(writer, trigger_once: bool):
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query


def clean_sales_stream(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                       trigger_once: bool = True) -> DataFrame:
    """Append clean sales lines to the parquet table ``out`` as raw lines arrive."""
    writer = (clean_sales(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    _run(writer, trigger_once)
    return spark.read.parquet(out)


def daily_counts_stream(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                        trigger_once: bool = True) -> DataFrame:
    """Keep the lines and distinct sales per district and sale date up to date below ``out``.

    Totals and the sales already counted are streaming state, so a batch costs what it holds and a late line
    re-reads no history. The newest row of a day counts.
    """
    day = ["code_arrondissement", "date_mutation"]
    changes = f"{out}/changes"

    def store_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    kept = clean_sales(lines).select(*day, "id_mutation")
    first_lines = kept.dropDuplicates()
    totals = kept.select(*day, F.lit(1).alias("lines"), F.lit(0).alias("sales")).unionByName(
        first_lines.select(*day, F.lit(0).alias("lines"), F.lit(1).alias("sales"))
    ).groupBy(*day).agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    writer = totals.writeStream.outputMode("update").foreachBatch(store_changes).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    newest = F.max_by(F.struct("lines", "sales"), "batch_id").alias("newest")
    return spark.read.parquet(changes).groupBy(*day).agg(newest).select(*day, "newest.*")


def dedup_stream(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                 trigger_once: bool = True) -> DataFrame:
    """Append each distinct raw line to ``out`` the first time it is seen; 16 bytes of state per line."""
    # null columns are left out of the JSON text, so they differ from empty ones
    digest = F.unhex(F.md5(F.to_json(F.struct(*SALES_LINE_COLUMNS)).cast("binary")))
    first_seen = lines.select(*SALES_LINE_COLUMNS, digest.alias("digest")).dropDuplicates(["digest"]).drop("digest")
    writer = (first_seen.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    _run(writer, trigger_once)
    return spark.read.parquet(out).select(*SALES_LINE_COLUMNS)
