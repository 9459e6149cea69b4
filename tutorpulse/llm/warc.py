"""Web pages in WARC archives: writing them with Spark, and reading archives of any size in parts.

Archives are written as text files of whole records. For reading, Spark cuts the files wherever
the version line that begins a record appears, so many tasks can share a large file. The same line
may also stand inside a page. Each place is therefore only a candidate: its header tells where the
next record would begin. Following these links from the start of the file, in jumps of doubling
length, reaches the real records and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorpulse.session import new_run_dir, shared_dir

VERSION_LINE = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
PAGE_ID = "urn:page:"
RECORDS_PER_FILE = 20_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(sha1_hex: Column) -> Column:
    """The usual base32 form of a hexadecimal SHA-1: 5 bytes make 8 digits."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column]) -> Column:
    """``name: value`` lines; a null value leaves its line out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) into WARC files in ``folder``.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the largest id is
    written in full. The others become ``revisit`` records, which name it and leave the html out.
    Null html counts as empty. Rows that repeat the largest id are all written in full, and a row
    without an id is a revisit wherever an equal page has one.

    The ids of repeated html are found from hashes alone and written to a table of their own. Spark
    then knows how large it is, and broadcasts it only if small; pages are shuffled otherwise.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("size"),
                        F.sha1(html.cast("binary")).alias("digest"))
    originals = new_run_dir(spark, "warc-originals")
    (rows.filter(F.col("size") >= least_bytes).groupBy("digest")
     .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
     .select("digest", "original").write.parquet(originals))
    rows = rows.join(spark.read.schema("digest string, original bigint").parquet(originals), "digest", "left")
    revisit = F.coalesce(F.coalesce(F.col("page_id") < F.col("original"), F.col("original").isNotNull()), F.lit(False))

    def urn(page_id: Column) -> Column:
        return F.concat(F.lit(f"<{PAGE_ID}"), page_id.cast("string"), F.lit(">"))

    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))),
        F.lit(GAP), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    fields = _header(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("original")))),
        ("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("answer").cast("string")))
    # The line separator that Spark writes completes the record's closing gap.
    record = F.concat(F.lit(VERSION_LINE), fields, F.lit(GAP), F.col("answer"), F.lit(GAP[:-1]))
    (rows.withColumn("answer", answer).select(record.alias("value"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _field(head: Column, name: str) -> Column:
    """A header field's value without spaces around it; null if missing or empty."""
    return F.nullif(F.trim(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*)$", 1)), F.lit(""))


def _with_record(rows: DataFrame) -> DataFrame:
    """What the text ``value`` says if a record's header begins there.

    ``length`` is null where there is no readable header with a length. ``whole`` tells whether
    ``value`` is exactly one record; only then are the fields of its payload set.
    """
    text, head, raw = F.col("value"), F.col("head"), F.col("value").cast("binary")
    ended = F.octet_length(text) > F.octet_length(head)
    rows = (rows.withColumn("head", F.substring_index(text, GAP, 1))
            .withColumn("length", F.when(ended, _field(head, "Content-Length").try_cast("bigint"))))
    begin = F.octet_length(head) + len(GAP)
    rows = rows.withColumn("whole", F.coalesce(
        F.octet_length(text) == begin + F.col("length") + len(GAP), F.lit(False)))
    block = F.when(F.col("whole"), F.substring(raw, begin + 1, F.col("length").cast("int")))
    rows = rows.withColumn("block", block).withColumn(
        "answer", F.substring_index(F.col("block").cast("string"), GAP, 1))
    payload = F.substring(F.col("block"), F.octet_length("answer") + len(GAP) + 1, F.col("length").cast("int"))
    return rows.withColumn("payload", payload).withColumns({
        "next": F.col("position") + begin + F.col("length") + len(GAP) + len(VERSION_LINE),
        "record_type": _field(head, "WARC-Type"),
        "record_id": _field(head, "WARC-Record-ID"),
        "target_uri": _field(head, "WARC-Target-URI"),
        "refers_to": _field(head, "WARC-Refers-To"),
        "stated_digest": F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha1:", ""),
        "stated_bytes": _field(F.col("answer"), "Content-Length").try_cast("bigint"),
        "seen_digest": base32(F.sha1("payload")),
        "seen_bytes": F.octet_length("payload").cast("bigint")})


RECORD_FIELDS = ["record_type", "record_id", "target_uri", "refers_to", "stated_digest", "stated_bytes",
                 "seen_digest", "seen_bytes"]


def _places(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' text cut at every version line: ``path, start, line, value`` in file order."""
    return (spark.read.option("lineSep", VERSION_LINE).text(folder)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                    F.monotonically_increasing_id().alias("line"), "value"))


def _positioned(rows: DataFrame) -> DataFrame:
    """``rows`` with ``file`` (a number) and ``position``, their place in the file in bytes.

    It adds up the ``size`` of all rows before, so one task sees a row for each record of a file.
    """
    in_file = Window.partitionBy("path").orderBy("start", "line")
    before = F.sum(F.col("size") + len(VERSION_LINE)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumns({"file": F.first("line").over(in_file), "position": F.coalesce(before, F.lit(0))})


def reachable(links: DataFrame) -> DataFrame:
    """``file, position`` of all places on the chain that begins at each file's first record.

    ``links`` holds ``file, position, next``. In every round, places known to be on the chain pass
    this on across their jump, and then all jumps double, so a file of n records takes log2(n)
    rounds. Each round is cut off with a reliable checkpoint.
    """
    first = F.col("position") == len(VERSION_LINE)
    now = links.select("file", "position", F.col("next").alias("jump"), first.alias("on_chain")).checkpoint()
    while not now.filter(first & F.col("jump").isNotNull()).isEmpty():
        open_ends = now.filter(F.col("jump").isNotNull())
        further = open_ends.select("file", F.col("position").alias("jump"), F.col("jump").alias("far"))
        nothing = F.lit(None).cast("bigint")
        now = (open_ends.join(further, ["file", "jump"], "left").select("file", "position", F.col("far").alias("jump"), "on_chain")
               .unionAll(open_ends.filter("on_chain").select("file", F.col("jump").alias("position"), nothing, "on_chain"))
               .unionAll(now.filter(F.col("jump").isNull()))
               .groupBy("file", "position").agg(F.max("jump").alias("jump"), F.max("on_chain").alias("on_chain"))
               .checkpoint())
    return now.filter("on_chain").select("file", "position")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the WARC files in ``folder``, with its header's fields.

    ``seen_digest`` and ``seen_bytes`` describe the payload as read, ``stated_digest`` and
    ``stated_bytes`` what the record says of it, which for a ``revisit`` is all there is.
    ``with_payload`` adds the bytes. Files that don't begin with a record give no rows, and a
    damaged file gives those before the damage. Records whose payload contains version lines were
    cut there; they are put together again in a second reading, which others don't need.
    """
    shared_dir(spark)
    fields = RECORD_FIELDS + ["payload"] * with_payload
    empty = F.lit(0).cast("bigint")
    parts = _with_record(_places(spark, folder).withColumn("position", empty))
    links = _positioned(parts.select("path", "start", "line", F.octet_length("value").alias("size"), "next",
                                     "whole", *fields)).withColumn("next", F.col("next") + F.col("position")).checkpoint()
    chain = reachable(links.filter("position > 0 AND next IS NOT NULL").select("file", "position", "next"))
    known = links.join(chain.withColumn("real", F.lit(True)), ["file", "position"], "left")
    records = known.filter("real")
    if records.filter("NOT whole").isEmpty():
        return records.select(*fields)
    # Every part belongs to the last real record at or before it.
    upto = Window.partitionBy("file").orderBy("position")
    owner = F.last(F.when(F.col("real"), F.struct("position", "whole")), ignorenulls=True).over(upto)
    torn = (known.withColumn("owner", owner).filter("NOT owner.whole")
            .select("path", "position", F.col("owner.position").alias("owner")))
    texts = _positioned(_places(spark, folder).withColumn("size", F.octet_length("value")))
    joined = (texts.join(torn, ["path", "position"]).groupBy("path", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("parts"))
              .select(F.array_join("parts.value", VERSION_LINE).alias("value"), empty.alias("position")))
    return records.filter("whole").select(*fields).unionByName(_with_record(joined).select(*fields))


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives into the shared folder, and tell what reading them back gives.

    Per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``. For pages written in
    full, size and digest are those of the payload that was read.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "pages-warc")
    write_archives(pages, folder, least_bytes)

    def page(name: str) -> Column:
        return F.regexp_extract(name, f"^<{PAGE_ID}(-?[0-9]+)>$", 1).try_cast("bigint")

    full = F.col("record_type") == "response"
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.when(full, F.col("seen_bytes")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(full, F.col("seen_digest")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record in newly written archives."""
    return archive_round_trip(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
