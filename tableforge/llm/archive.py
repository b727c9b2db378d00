"""Content-addressed archive of web records.

An archive has two tables. ``payloads`` holds each distinct payload once, under its
SHA-256 digest. ``records`` holds the exact header text of every WARC record and the
digest of its payload. A record whose payload an earlier record already has is a
revisit of it. Joining the two tables on the digest gives back each record in full;
every payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EOL = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def base32(hex_digits: Column, length: int = 40) -> Column:
    """Upper-case base32 of a hex string whose length is a multiple of five: five hex digits make four of base32."""
    groups = [F.lpad(F.conv(F.substring(hex_digits, i, 5), 16, 32), 4, "0") for i in range(1, length + 1, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line. Line breaks in the value are percent-encoded, so a value cannot start another header."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), safe, F.lit(EOL))


def _header(kind: Column, date: str) -> Column:
    ident = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = kind == "revisit"
    return F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", ident(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.coalesce(F.col("url"), F.lit(""))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", ident(F.col("first_id"))), _line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit(EOL),
    )


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write an archive of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is the response and the others revisit it; smaller payloads are
    always responses. A NULL html is an empty payload. Rows that repeat the smallest
    page_id are responses too. Payloads in revisits are not stored again.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    raw = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    raw.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    rows = raw.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"), base32(F.sha1("payload")).alias("sha1"))
    firsts = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    linked = rows.join(firsts, "digest", "left")
    kind = F.when(F.col("first_id").isNull() | F.col("page_id").eqNullSafe(F.col("first_id")), "response").otherwise("revisit")
    linked.select("page_id", "digest", _header(kind, date).alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its exact ``header`` and its ``payload``, for revisits that of the response.

    Fails on a payload that does not match its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    checked = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken).alias("payload"))
    return spark.read.parquet(f"{path}/records").join(checked, "digest")


def header_value(header: Column, name: str) -> Column:
    """The value of a header line, NULL where the record has none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def described(records: DataFrame) -> DataFrame:
    """What the records say of themselves: page, payload size and digest, type and the page that a revisit refers to."""
    page = lambda name: F.regexp_extract(header_value(F.col("header"), name), rf"{RECORD_ID}(-?\d+)", 1).try_cast("long")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
        header_value(F.col("header"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
