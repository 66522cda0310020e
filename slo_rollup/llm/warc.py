"""Write pages to WARC archives and put them together again.

A page is an HTTP response with chunked transfer encoding. A long record is cut
into segments: the first keeps the record's type, the others are continuation
records that name it and carry their number, and the last one carries the total
length. Reading groups segments by that name, orders them by number, checks the
total, and then undoes the chunks. A page whose payload equals another's is a
revisit record that points to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup.llm.quality_rules import let
from slo_rollup.llm.tables import small, written

REVISIT_BYTES = 1000  # shorter payloads are stored again
SEGMENT = 16_384  # characters of a record's block in one segment
CHUNK = 4096  # characters of a payload in one transfer chunk
FILE_RECORDS = 5000
_END = "\r\n"
_HTTP = _END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", _END])


def _cut(text: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda s: F.substring(text, s, F.lit(size)))


def _chunked(payload: Column) -> Column:
    parts = F.filter(_cut(payload, CHUNK), lambda p: p != "")
    framed = F.transform(parts, lambda p: F.concat(F.lower(F.hex(F.octet_length(p))), F.lit(_END), p, F.lit(_END)))
    return F.concat(F.concat_ws("", framed), F.lit(f"0{_END}{_END}"))


def _record(kind: Column, name: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the blank lines that end it; fields whose value is null are left out."""
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields]
    return F.concat_ws(
        _END,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), name),
        *lines,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page under ``path``, in UTF-8; a null page text is an empty payload.

    Among equal payloads of ``REVISIT_BYTES`` or more, the page with the largest
    id is stored and the others revisit it. Ids must be unique and not null.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"\s+", "%20").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )
    digest = F.sha1(F.col("html").cast("binary"))
    long = written(rows.where(F.octet_length("html") >= REVISIT_BYTES).select("id", digest.alias("digest")), "digests")
    copied = long.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(long.join(copied, "digest").where("id <> first").select("id", "first"), "copies")
    rows = rows.join(small(copies), "id", "left")

    def name(col: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(col).cast("string"), F.lit(">"))

    about = [
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
    ]
    revisit = [*about, ("WARC-Refers-To", name("first"))]
    revisit += [("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))]

    def segments(parts: Column) -> Column:
        last = F.size(parts)
        total = F.aggregate(parts, F.lit(0), lambda n, p: n + F.octet_length(p)).cast("string")

        def segment(part: Column, k: Column) -> Column:
            number = ("WARC-Segment-Number", F.when(last > 1, (k + 1).cast("string")))
            length = ("WARC-Segment-Total-Length", F.when(k + 1 == last, total))
            more = F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(":"), (k + 1).cast("string"), F.lit(">"))
            rest = _record(F.lit("continuation"), more, [("WARC-Segment-Origin-ID", name("id")), number, length], part)
            return F.when(k == 0, _record(F.lit("response"), name("id"), [*about, number], part)).otherwise(rest)

        return F.transform(parts, segment)

    stored = let(_cut(F.concat(F.lit(_HTTP), _chunked(F.col("html"))), SEGMENT), segments)
    again = F.array(_record(F.lit("revisit"), name("id"), revisit, F.lit(_HTTP)))
    records = rows.select(F.explode(F.when(F.col("first").isNull(), stored).otherwise(again)).alias("value"))
    # Two line ends close a record, so they part the lines of this text file.
    records.write.option("lineSep", _END * 2).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def unchunked(block: bytes) -> bytes | None:
    """The payload of an HTTP response with chunked transfer encoding; null if the framing is broken."""
    at = block.find(b"\r\n\r\n") + 4
    if at < 4:
        return None
    parts = []
    while True:
        end = block.find(b"\r\n", at)
        try:
            size = int(block[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        at = end + 2
        if size == 0:
            return b"".join(parts)
        if size < 0 or block[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(block[at : at + size])
        at += size + 2


def parsed_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of every record."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4 : at]
        at += 4


_FIELDS = {
    "name": "warc-record-id",
    "kind": "warc-type",
    "refers_to": "warc-refers-to",
    "digest": "warc-payload-digest",
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0):
            rows: list[list] = []
            size = 0
            for fields, block in parsed_records(archive.as_py()):
                whole = "warc-segment-number" not in fields
                payload = unchunked(block) if whole and fields["warc-type"] == "response" else None
                rows.append([*map(fields.get, _FIELDS.values()), payload, None if whole else block])
                size += len(block)
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(_FIELDS) + [pa.binary()] * 2
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=[*_FIELDS, "payload", "block"])


def _unchunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = pa.array([None if b is None else unchunked(b) for b in batch.column(1).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), payloads, batch.column(2)], names=["name", "payload", "digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(name, kind, refers_to, digest, payload) of every page record under ``path``.

    A segmented record is put together by its origin. Its payload is null if a
    segment is missing or repeated, or the total length is another.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    kinds = ", ".join([*(f"{f} string" for f in _FIELDS), "payload binary", "block binary"])
    records = files.mapInArrow(_read, kinds)  # read once for whole records and once for segments, not stored again
    whole = records.where("number is null").select("name", "kind", "refers_to", "digest", "payload")
    part = F.struct(F.col("number").cast("int").alias("number"), "block")
    groups = records.where("number is not null").groupBy(F.coalesce("origin", "name").alias("name"))
    groups = groups.agg(F.sort_array(F.collect_list(part)).alias("parts"), F.max(F.col("total").cast("bigint")).alias("total"), F.max("digest").alias("digest"))
    block = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["block"]))
    in_order = F.forall(F.transform("parts", lambda p, k: p["number"] == k + 1), lambda same: same)
    joined = groups.select("name", block.alias("block"), "digest", (in_order & (F.size("parts") > 1)).alias("complete"), "total")
    joined = joined.select(
        "name", F.when(F.col("complete") & (F.octet_length("block") == F.col("total")), F.col("block")).alias("block"), "digest"
    )
    joined = joined.mapInArrow(_unchunk, "name string, payload binary, digest string")
    return whole.union(joined.select("name", F.lit("response"), F.lit(None).cast("string"), "digest", "payload"))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and describe what reading them gives, one row per page."""
    write_archives(pages, path)

    def number(col: str) -> Column:
        return F.regexp_extract(col, r"urn:page:(-?\d+)", 1).cast("bigint")

    found = read_archives(pages.sparkSession, path).select(
        number("name").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
    found = written(found, "pages")
    again = found.where("record_type = 'revisit'").drop("payload_bytes")
    sizes = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes")
    wanted = small(again.select("refers_to").distinct())
    again = again.join(small(sizes.join(wanted, "refers_to", "left_semi")), "refers_to", "left")
    return found.where("record_type <> 'revisit'").unionByName(again)
