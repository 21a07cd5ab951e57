"""Write web pages as WARC archives and read archives back in parallel.

An archive is split at every occurrence of the record magic, in any task. Some
of those lie inside payloads. Each candidate names its successor (its offset
plus the lengths it states), and only candidates on the chain that begins at
the file's start are records. The chain is followed by pointer jumping: reach
doubles in each round. Candidates that directly follow one another are first
joined to segments, so rounds grow with the number of false candidates only.

A null payload is empty. Line breaks in a URL are percent-encoded and a null
URL is left out. Rows that repeat a page_id are records of their own; a null
page_id loses to every other among equal payloads and reads back as null. What
follows a broken record in a file is not reachable, and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import small, stored
from starloom.session import scratch_path

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
DATE = "2000-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    hexed = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _page(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least: int = 0, date: str = DATE) -> None:
    """Write ``pages`` (page_id, url, html) to the new folder ``path``, a file per task.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest page_id is a response and the others are revisits without payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
                        F.octet_length(payload).alias("size"), base32_sha1(payload).alias("digest"))
    copied = stored(rows.where(F.col("size") >= least).groupBy("digest").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("first")).where("copies > 1").drop("copies"), "copied")
    marked = rows.join(copied, "digest", "left").withColumn(
        "revisit", F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))
    body = F.when(F.col("revisit"), "").otherwise(F.col("html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(MAGIC), _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page(F.col("page_id"))), _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", url), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", F.when(F.col("revisit"), _page(F.col("first")))),
        _field("X-Payload-Length", F.col("size").cast("string")),
        _field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    marked.select(record.alias("value")).write.text(path, lineSep=GAP)


def _header(value: Column, name: str) -> Column:
    found = F.regexp_extract(F.substring_index(value, GAP, 1), rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (file, at, next) on the chain from each file's start."""
    order = Window.partitionBy("file").orderBy("at")
    linked = stored(candidates.withColumn("follows", F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False)))
                    .withColumn("plain", F.coalesce(F.lead("at").over(order) == F.col("next"), F.lit(False))), "linked")
    targets = linked.where("not plain and next is not null").select(
        "file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    heads = linked.join(targets, ["file", "at"], "left").withColumn(
        "head", F.when(~F.col("follows") | F.col("target"), F.col("at")))
    segments = stored(heads.withColumn("head", F.last("head", ignorenulls=True).over(order)), "segments")
    jumps = segments.groupBy("file", "head").agg(F.max_by("next", "at").alias("to"))
    reached = segments.where("at = 0").select("file", "head")
    count = -1
    while count < (count := reached.count()):
        further = reached.join(jumps, ["file", "head"]).select("file", F.col("to").alias("head"))
        starts = jumps.select("file", "head")
        reached = stored(reached.union(further.join(starts, ["file", "head"], "left_semi")).distinct(), "reached")
        onward = jumps.select("file", F.col("head").alias("to"), F.col("to").alias("beyond"))
        jumps = stored(jumps.join(onward, ["file", "to"], "left").select(
            "file", "head", F.col("beyond").alias("to")), "jumps")
    return segments.join(reached, ["file", "head"], "left_semi").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in ``path``: file, header fields and payload.

    The archives are read twice. The first pass keeps only offsets, lengths and
    hashes of what lies between two magics. In the second, a piece that is a whole
    record is read where it lies; only pieces of records with a magic inside
    them, and pieces that look like those, are brought together.
    """
    value = F.col("value")
    lines = spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.xxhash64(value, F.octet_length(value)).alias("hash"), "value")
    length = len(MAGIC)
    head = F.octet_length(F.substring_index("value", GAP, 1))
    content = _header(value, "Content-Length").try_cast("long")
    pieces = stored(lines.select(
        "file", "block", F.monotonically_increasing_id().alias("line"), "hash", F.octet_length(value).alias("size"),
        (length + head + 2 * len(GAP) + content).alias("whole")), "pieces")
    before = Window.partitionBy("file").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(pieces.withColumn("at", F.sum(F.col("size") + length).over(before) - length).select(
        "file", "hash", "at", (F.col("at") + F.col("whole")).alias("next")), "candidates")
    records = _reachable(placed.where("at is not null").select("file", "at", "next")).withColumn("record", F.col("at"))
    upto = Window.partitionBy("file").orderBy("at")
    owned = stored(placed.join(records, ["file", "at"], "left").withColumn(
        "record", F.last("record", ignorenulls=True).over(upto)).withColumn(
        "end", F.last(F.when(F.col("record") == F.col("at"), F.col("next")), ignorenulls=True).over(upto)).withColumn(
        "alone", F.coalesce((F.col("record") == F.col("at")) & (
            F.coalesce(F.lead("at").over(upto), F.col("end")) >= F.col("end")), F.lit(False))), "owned")
    # Equal pieces can stand for each other, so a hash says enough about them.
    mixed = small(stored(owned.where("not alone").select("file", "hash").distinct(), "mixed"), F.length("file"))
    whole = lines.join(mixed, ["file", "hash"], "left_anti").select("file", "value")
    texts = lines.join(mixed, ["file", "hash"]).groupBy("file", "hash").agg(F.first("value").alias("value"))
    joined = owned.where("at < end").join(texts, ["file", "hash"]).groupBy("file", "record").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "value")))["value"], MAGIC).alias("value"))
    whole = whole.unionByName(joined.select("file", "value"))
    header = F.length(F.substring_index("value", GAP, 1))
    page = lambda name: F.regexp_extract(_header(F.col("value"), name), r"urn:page:(-?\d+)", 1).try_cast("long")
    return whole.select(
        "file", _header(F.col("value"), "WARC-Type").alias("record_type"),
        page("WARC-Record-ID").alias("page_id"), page("WARC-Refers-To").alias("refers_to"),
        _header(F.col("value"), "WARC-Target-URI").alias("url"),
        F.replace(_header(F.col("value"), "WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("stated_digest"),
        _header(F.col("value"), "X-Payload-Length").try_cast("long").alias("stated_length"),
        F.substr("value", header + len(GAP) + 1, F.length("value") - header - 2 * len(GAP)).alias("payload"))


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        "page_id",
        F.when(revisit, F.col("stated_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type", "refers_to")
