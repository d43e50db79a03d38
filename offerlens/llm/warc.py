"""WARC archives of web pages, written and read as distributed files.

Payloads are framed as chunked HTTP responses. A long record is cut into segments:
the first carries the record's headers, continuation records name its id and
their number, and the last one the total length. Segments may be in any file.
Reading groups them by origin, orders them by number, verifies the length and
undoes the chunked framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import text as T
from offerlens.session import new_run_dir

CHUNK_CHARS, SEGMENT_CHARS = 16_384, 65_536
#: Payloads of this many bytes or more are stored once; equal ones revisit them.
LEAST_REVISIT_BYTES = 100
#: Bounds an archive file, which one task reads whole.
RECORDS_PER_FILE = 4_000
MOST_BROADCAST = 500_000
END = "\r\n"
#: The profile of revisits that stand for an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_PART = ("record_id string, type string, refers_to string, segment int, total bigint, "
         "block binary")


def _pieces(text: Column, size: int) -> Column:
    """``text`` cut into pieces of ``size`` characters; one empty piece if it is empty."""
    last = F.greatest(F.lit(0), F.floor((F.char_length(text) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _http(payload: Column) -> Column:
    """An HTTP response with ``payload`` in chunked transfer coding."""
    chunk = F.transform(F.filter(_pieces(payload, CHUNK_CHARS), lambda p: p != ""), lambda p: F.concat(
        F.hex(F.octet_length(p)), F.lit(END), p, F.lit(END)))
    return F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          f"Transfer-Encoding: chunked{END}{END}"),
                    F.array_join(chunk, ""), F.lit(f"0{END}{END}"))


def write_pages(pages: DataFrame, path: str) -> None:
    """Write one record for each page to gzipped WARC files in ``path``.

    The page with the smallest id among equal payloads of 100 bytes or more is a
    response, the others are revisits of it. A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(
        html.alias("html"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.xxhash64(html).alias("_t1"), F.xxhash64(F.lit(1), html).alias("_t2"),
        F.col("page_id").isNull().alias("_late"), "page_id",
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                 F.lit(":"), F.hex(F.xxhash64("url", "html")), F.lit(">")).alias("id"))
    first = (keyed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("_t1", "_t2")
             .agg(F.min(F.struct("_late", "page_id", "id")).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").select("_t1", "_t2", F.col("_first.id").alias("_first")))
    first = T.stored(first, "first_payloads")
    records = keyed.join(T.bounded_broadcast(first, first.count(), MOST_BROADCAST),
                         ["_t1", "_t2"], "left")
    revisit = F.col("_first").isNotNull() & (F.col("_first") != F.col("id"))
    block = F.when(revisit, F.lit("")).otherwise(_http(F.col("html")))
    parts = (records.select("id", "url", F.sha2("html", 256).alias("digest"), F.when(revisit, F.col("_first")).alias("_first"),
                            block.alias("block"))
             .select("*", F.octet_length("block").alias("total"),
                     F.posexplode(_pieces(F.col("block"), SEGMENT_CHARS)).alias("at", "part"),
                     F.greatest(F.lit(1), F.ceil(F.char_length("block") / SEGMENT_CHARS)).alias("n")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))
    optional = lambda when, text: F.when(when, text).otherwise("")
    at, many = F.col("at"), F.col("n") > 1
    record = F.concat(
        F.lit(f"WARC/1.0{END}"),
        F.when(at > 0, F.concat(
            F.lit(f"WARC-Type: continuation{END}"), line("WARC-Segment-Origin-ID", F.col("id")),
            line("WARC-Record-ID", F.concat(F.lit("<urn:segment:"), at + 1, F.lit(":"),
                                            F.substring("id", 2, 1 << 20)))))
        .otherwise(F.concat(line("WARC-Type", F.when(F.col("_first").isNull(), "response")
                                 .otherwise("revisit")),
                            line("WARC-Record-ID", F.col("id")), line("WARC-Target-URI", F.col("url")),
                            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
                            F.when(F.col("_first").isNull(), line(
                                "Content-Type", F.lit("application/http; msgtype=response")))
                            .otherwise(F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)),
                                                line("WARC-Refers-To", F.col("_first")))))),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        optional(many, line("WARC-Segment-Number", at + 1)),
        optional(many & (at + 1 == F.col("n")), line("WARC-Segment-Total-Length", F.col("total"))),
        line("Content-Length", F.octet_length("part")), F.lit(END), F.col("part"))
    (parts.select(record.alias("value")).write.option("lineSep", END * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def decode(block: bytes) -> bytes:
    """The payload of an HTTP response block, chunked framing undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + size + 4


def _records(data: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split(END)[1:])
        size = int(head["Content-Length"])
        yield (head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), head["WARC-Type"],
               head.get("WARC-Refers-To"), int(head.get("WARC-Segment-Number", 0)),
               int(head.get("WARC-Segment-Total-Length", 0)), data[end + 4:end + 4 + size])
        at = end + size + 8


def _parse(segmented: bool):
    columns = [c.split()[0] for c in _PART.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [r if segmented else (*r[:5], decode(r[5]) if r[1] == "response" else None)
                        for r in _records(gzip.decompress(content)) if (r[3] > 0) == segmented]
                for i in range(0, len(rows), 500):
                    yield pd.DataFrame(rows[i:i + 500], columns=columns)
    return parse


def _assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for record, kind, refers_to, parts in zip(batch["record_id"], batch["type"],
                                                  batch["refers_to"], batch["parts"]):
            copies = sum(p["segment"] == 1 for p in parts)
            blocks = {p["segment"]: p["block"] for p in parts}
            block = b"".join(blocks[k] for k in sorted(blocks))
            whole = len(block) == max(p["total"] for p in parts)
            out += [(record, kind, refers_to, decode(block) if whole else None)] * max(1, copies)
        yield pd.DataFrame(out, columns=["record_id", "type", "refers_to", "payload"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: (record_id, type, refers_to, payload).

    Segmented records are whole again; one whose parts do not add up to its total
    length has a null payload, as have revisits. A record written twice is
    returned twice.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    whole = files.mapInPandas(_parse(False), _PART).select(
        "record_id", "type", "refers_to", F.col("block").alias("payload"))
    parts = files.mapInPandas(_parse(True), _PART).groupBy("record_id").agg(
        F.min_by("type", "segment").alias("type"), F.max("refers_to").alias("refers_to"),
        F.collect_list(F.struct("segment", "total", "block")).alias("parts"))
    return whole.unionByName(parts.mapInPandas(
        _assemble, "record_id string, type string, refers_to string, payload binary"))


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's payload."""
    path = new_run_dir(spark, "warc")
    write_pages(T.read(spark, folder, "pages"), path)
    page = lambda record: F.split_part(record, F.lit(":"), F.lit(3)).try_cast("long")
    rows = T.stored(read_records(spark, path).select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest")), "payloads")
    targets = rows.where("type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("bytes").alias("_bytes"),
        F.col("digest").alias("_digest")).distinct()
    return rows.join(targets, F.coalesce("refers_to", "record_id") == F.col("_id"), "left").select(
        page(F.col("record_id")).alias("page_id"), F.col("_bytes").alias("payload_bytes"),
        F.col("_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"))
