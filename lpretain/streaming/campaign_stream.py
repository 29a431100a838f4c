"""Store new campaigns as campaign payload files arrive.

Every element of every array body is a candidate.  Within a batch one row
per campaign id is kept (the earliest fetch, then the first position);
ids already stored or appended by an earlier batch are anti-joined away
(exact text, NULL equals NULL, stored 'None' read as NULL).  Each batch
writes its own folder with overwrite, so a restart adds no id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lpretain import schemas
from lpretain.sources.campaigns import explode_campaigns, not_stored
from lpretain.sources.tables import Store

APPENDED = "stream/campaigns"
BATCH = "batch_id"
_APPENDED_SCHEMA = StructType(list(schemas.STORED_CAMPAIGNS.fields) + [StructField(BATCH, LongType(), True)])


def appended(store: Store) -> DataFrame:
    df = store.read(APPENDED, _APPENDED_SCHEMA)
    return df if df is not None else store.spark.createDataFrame([], _APPENDED_SCHEMA)


def campaign_batch(store: Store, stored: DataFrame, batch: DataFrame, batch_id: int) -> None:
    rows = explode_campaigns(batch, extra=["fetched_at"])
    fields = F.struct(*schemas.STORED_CAMPAIGN_COLUMNS)
    first = rows.groupBy("campaign_id").agg(
        F.min_by(fields, F.struct("fetched_at", "opportunity_id", "position")).alias("_r")
    ).select("_r.*")
    earlier = appended(store).where(F.col(BATCH) < batch_id).select(*schemas.STORED_CAMPAIGN_COLUMNS)
    known = stored.select(*schemas.STORED_CAMPAIGN_COLUMNS).unionByName(earlier)
    new = not_stored(first, known).select(*schemas.STORED_CAMPAIGN_COLUMNS)
    new.write.mode("overwrite").parquet(f"{store.path(APPENDED)}/{BATCH}={batch_id}")


def run_campaign_stream(spark: SparkSession, landing: str, stored: DataFrame, store: Store, checkpoint: str,
                        max_files_per_trigger: int | None = None, base_path: str | None = None) -> None:
    reader = spark.readStream.schema(schemas.CAMPAIGN_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    query = (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda df, bid: campaign_batch(store, stored, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def appended_campaigns(store: Store) -> DataFrame:
    return appended(store).select(*schemas.STORED_CAMPAIGN_COLUMNS)
