"""The ingestion stream sends rows without a time or of unknown workbooks to quarantine."""

from pyspark.sql import functions as F

from faultline.sources.tables import read_table
from faultline.streaming.ingest import ingested, start_ingest_stream


def test_unknown_workbooks_and_missing_times_are_quarantined(spark, root, scratch):
    base = str(root / "sf0.001")
    rows = read_table(spark, base, "sensor_readings").where("reading_id % 40 = 0")
    odd = F.col("reading_id") % 120 == 0
    rows = rows.withColumn("file_id", F.when(odd, -F.col("file_id") - 1).otherwise(F.col("file_id"))).checkpoint()
    rows.write.parquet(f"{scratch}/landing")
    workbooks = read_table(spark, base, "workbooks")
    start_ingest_stream(
        spark, f"{scratch}/landing", workbooks, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/checkpoint"
    ).awaitTermination()
    ids = lambda df: {r.reading_id for r in df.select("reading_id").collect()}
    refused = ids(rows.where(odd | F.col("ts").isNull()))
    assert refused and ids(spark.read.parquet(f"{scratch}/quarantine")) == refused
    kept = ids(ingested(spark, f"{scratch}/table"))
    assert kept and not kept & refused and kept <= ids(rows)
