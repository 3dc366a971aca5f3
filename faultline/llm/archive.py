"""A web archive that stores every payload once.

An archive is a folder with two tables. ``headers`` keeps the exact header of each WARC
record, ``payloads`` the bytes of each distinct payload under their SHA-256. Records come
back by joining the two; a payload that no longer has its digest stops the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.common import saved, small_or_shuffled
from faultline.sources.storage import new_scratch_dir
from faultline.sources.tables import read_table

# Equal payloads below this size are archived as responses of their own.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = "\r\n\r\n"


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(fields: dict[str, Column]) -> Column:
    """A record's header up to the empty line; fields that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``, a record for each row.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the smallest
    page_id is a response and the others are revisits that refer to it; repeated rows of that
    page are responses too. A NULL html is an empty payload, and a NULL page_id comes after all
    others. ``captured_at`` goes into every header."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = saved(captured.select("page_id", "url", "digest", F.octet_length("payload").alias("size")), "archive-rows")
    shared = small_or_shuffled(
        saved(
            rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first_page"))
            .where(F.col("n") > 1).select(F.col("digest").alias("shared_digest"), "first_page"),
            "archive-shared",
        )
    )
    is_shared = F.col("digest") == F.col("shared_digest")
    linked = rows.join(shared, is_shared, "left")
    revisit = F.col("shared_digest").isNotNull() & (F.col("size") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = _header({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _page_uri(F.col("page_id")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(revisit, _page_uri(F.col("first_page"))),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, 0).otherwise(F.col("size")).cast("string"),
    })
    linked.select(header.alias("header")).write.parquet(f"{path}/headers")

    alone = captured.join(shared, is_shared, "left_anti").select("digest", "payload")
    once = captured.join(shared, is_shared & F.col("page_id").eqNullSafe(F.col("first_page"))).select("digest", "payload")
    alone.unionByName(once.dropDuplicates(["digest"])).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: page_id, url, record_type, refers_to (a page_id), the full
    payload with its size and digest, and ``record``, the exact bytes of the WARC record."""
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    page = lambda name: F.regexp_extract("header", rf"\r\n{name}: <urn:page:(-?\d+)>", 1).try_cast("long")
    headers = spark.read.schema("header string").parquet(f"{path}/headers").select(
        "header", page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("named"),
    )
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    checked = payloads.select(
        F.concat(F.lit("sha256:"), "digest").alias("stored"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"),
    )
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(checked, F.col("named") == F.col("stored"), "left").select(
        "page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest",
        F.concat(F.encode("header", "UTF-8"), body, F.encode(F.lit(END_OF_RECORD), "UTF-8")).alias("record"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to an archive and describe the records read back from it."""
    path = new_scratch_dir(spark, "archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
