"""WARC archives: written with repeated payloads as revisits, read back by verified record chains.

An archive is read in parallel by cutting it at every occurrence of the version line that
starts a record.  A payload may hold that line too, so each cut is only a candidate: it
names the offset where its successor should start.  Following these links from the start of
a file, by pointer jumping, leaves the true records; other cuts go back into their payloads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.storage import stored
from eddy.session import ship_package

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Candidates within so many bytes of a file are followed in one task.
REACH_BYTES = 64 << 20


def with_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: of rows with equal payloads of ``min_bytes`` or more, all but the smallest id name that id."""
    digest = F.sha2(F.encode("payload", "UTF-8"), 256)
    facts = pages.select("id", digest.alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= min_bytes)
    repeated = facts.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(facts.join(repeated, "digest").where("id <> refers_to").select("id", "digest", "refers_to")
                      .dropDuplicates(["id", "digest"]), "revisits")
    # Rows of one id may differ in their payloads: only those with the repeated one are revisits.
    return pages.withColumn("digest", digest).join(revisits, ["id", "digest"], "left").drop("digest")


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               compression: str = "gzip", written: datetime | None = None) -> None:
    """Write one record per row into archives under ``folder``, which must not exist.

    A null payload counts as empty.  Rows whose payload of 100 bytes or more equals that of a
    smaller id become revisit records, which name that record and hold no payload.  White
    space and control characters in URLs are percent-encoded; a null URL gives no target
    header.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name("id")), field("WARC-Date", F.lit(date)),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(F.encode("payload", "UTF-8"), 256))),
        F.when(revisit, F.concat(field("WARC-Refers-To", name("refers_to")), field("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)
    with_revisits(rows).select(record.alias("value")).write.text(folder, compression=compression, lineSep=END)


def _header(content: bytes) -> tuple[int, dict[bytes, bytes]]:
    """Length of a record's header with its blank line (0 if it has none), and its fields."""
    end = content.find(b"\r\n\r\n")
    if end < 0:
        return 0, {}
    return end + 4, {k.lower(): v for k, v in re.findall(rb"(?m)^([\w-]+):[ \t]*([^\r\n]*)", content[:end])}


def _cuts(with_content: bool):
    """Number the bytes of each split's pieces. ``start`` is where the version line before a piece starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, at = None, 0
        for batch in batches:
            starts, ends = [], []
            for content, *own in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2))):
                if own != split:
                    split, at = own, 0
                content = content.as_py()
                head, fields = (0, {}) if with_content else _header(content)
                length = fields.get(b"content-length", b"")
                starts.append(at - len(MAGIC))
                ends.append(at + head + int(length) + len(END) if length.isdigit() and len(length) < 16 else None)
                at += len(content) + len(MAGIC)
                if not with_content:
                    ends[-1] = (ends[-1], at - len(MAGIC))
            columns = [batch.column(1), batch.column(2), pa.array(starts, pa.int64())]
            if with_content:
                yield pa.RecordBatch.from_arrays([*columns, batch.column(0)], ["path", "block", "start", "content"])
            else:
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, pa.int64()) for x in zip(*ends))],
                                                 ["path", "block", "start", "next", "until"])

    return run


def _followed(table: pa.Table) -> pa.Table:
    """Where the chain from each candidate leaves the group, and its last record before that."""
    table = table.sort_by("start")
    start, ahead = (table.column(c).fill_null(-1).to_numpy() for c in ("start", "next"))
    at = np.searchsorted(start, ahead)
    inside = at < len(start)
    inside[inside] = start[at[inside]] == ahead[inside]
    jump = np.where(inside, at, np.arange(len(start)))
    while not np.array_equal(jump, jump[jump]):
        jump = jump[jump]
    return pa.table([table.column("path"), table.column("start"), pa.array(ahead[jump]), pa.array(start[jump])],
                    names=["path", "start", "exit", "last"])


def _owners(candidates: pa.Table, entries: pa.Table) -> pa.Table:
    """The record that holds each candidate, from the record at which the chain enters the group.

    A group without such a record may lie in a record from ``before`` it that lasts ``until`` later.
    """
    candidates = candidates.sort_by("start")
    start, ahead = (candidates.column(c).fill_null(-1).to_numpy() for c in ("start", "next"))
    owner = np.full(len(start), entries.column("before")[0].as_py() if entries.num_rows else -1)
    at = entries.column("start")[0].as_py() if entries.num_rows else None
    place = {s: i for i, s in enumerate(start.tolist())}
    while at in place:
        owner[place[at]:] = at
        at = int(ahead[place[at]])
    if entries.num_rows and at is None:
        owner[start >= entries.column("until")[0].as_py()] = -1
    return pa.table([candidates.column("path"), candidates.column("start"), pa.array(owner)], names=["path", "start", "owner"])


def record_owners(candidates: DataFrame) -> DataFrame:
    """``path``, ``start`` and ``owner`` of each candidate (``path``, ``start``, ``next``): true records own themselves."""
    candidates = candidates.withColumn("part", F.floor(F.col("start") / REACH_BYTES))
    exits = jumps = stored(candidates.groupBy("path", "part").applyInArrow(
        _followed, "path string, start long, exit long, last long"), "record-jumps")
    reached = jumps.where("start = 0").select("path", "start", F.lit(-1).cast("long").alias("before"))
    while True:  # each pass doubles the distance that a jump covers
        ahead = (reached.select("path", "start").join(jumps, ["path", "start"])
                 .select("path", F.col("exit").alias("start"), F.col("last").alias("before"))
                 .join(jumps.select("path", "start"), ["path", "start"], "left_semi")
                 .join(reached, ["path", "start"], "left_anti"))
        ahead = stored(ahead.dropDuplicates(["path", "start"]), "records-reached")
        if ahead.isEmpty():
            break
        reached = reached.union(ahead)
        then = jumps.select("path", F.col("start").alias("exit"), F.col("exit").alias("exit2"), F.col("last").alias("last2"))
        jumps = stored(jumps.join(then, ["path", "exit"], "left")
                       .select("path", "start", F.coalesce("exit2", "exit").alias("exit"), F.coalesce("last2", "last").alias("last")),
                       "record-jumps")
    part = lambda c: F.floor(F.col(c) / REACH_BYTES)
    entries = reached.withColumn("part", part("start")).withColumn("until", F.lit(None).cast("long"))
    leaving = reached.select("path", "start").join(exits, ["path", "start"]).select("path", "last", "exit")
    spanned = (candidates.select("path", "part").distinct().join(entries, ["path", "part"], "left_anti").join(leaving, "path")
               .where((F.col("part") > part("last")) & (F.col("part") <= part("exit")))
               .select("path", F.lit(None).cast("long").alias("start"), F.col("last").alias("before"), "part",
                       F.col("exit").alias("until")))
    entries = entries.unionByName(spanned)
    return candidates.groupBy("path", "part").cogroup(entries.groupBy("path", "part")).applyInArrow(
        _owners, "path string, start long, owner long")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for content in batch.column(2):
            content = content.as_py()
            head, fields = _header(content)
            block = content[head:head + int(fields.get(b"content-length", b"0"))]
            if fields.get(b"content-type", b"").startswith(b"application/http"):
                block = block[_header(block)[0]:]
            get = lambda key: fields[key].decode("utf-8", "replace") if key in fields else None
            rows.append((get(b"warc-type"), get(b"warc-record-id"), get(b"warc-refers-to"), get(b"warc-target-uri"),
                         get(b"warc-payload-digest"), block))
        kinds = [pa.string()] * 5 + [pa.binary()]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                         ["path", "start", "type", "record_id", "refers_to", "uri", "digest", "payload"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives under ``folder``, plain or compressed as whole files.

    Returns ``path``, ``start`` (byte offset in the uncompressed file), ``type``,
    ``record_id``, ``refers_to``, ``uri``, ``digest`` (null where the header is absent) and
    ``payload``, which leaves out the head of an HTTP message.  Bytes that no chain of
    records from the start of a file reaches are not records and are left out.
    """
    ship_package(spark)
    pieces = spark.read.text(folder, lineSep=MAGIC).select(
        F.col("value").cast("binary").alias("content"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"))
    cuts = stored(pieces.mapInArrow(_cuts(False), "path string, block long, start long, next long, until long"), "record-cuts")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (cuts.groupBy("path", "block").agg((F.max("until") + len(MAGIC)).alias("size"))
             .select("path", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    bases = stored(bases, "split-offsets")
    candidates = cuts.join(bases, ["path", "block"]).select(
        "path", (F.col("start") + F.col("base")).alias("start"), (F.col("next") + F.col("base")).alias("next"))
    owners = record_owners(candidates.where("start >= 0"))
    inner = stored(owners.where("start <> owner"), "inner-cuts")
    content = (pieces.mapInArrow(_cuts(True), "path string, block long, start long, content binary")
               .join(bases, ["path", "block"]).select("path", (F.col("start") + F.col("base")).alias("start"), "content")
               .where("start >= 0"))
    if not inner.isEmpty():
        parts = content.join(inner, ["path", "start"], "left").where("owner is null or owner >= 0").withColumn(
            "owner", F.coalesce("owner", "start"))
        torn = inner.select("path", "owner").distinct().withColumn("torn", F.lit(True))
        parts = parts.join(torn, ["path", "owner"], "left")
        piece = F.when(F.col("start") > F.col("owner"), F.concat(F.lit(MAGIC).cast("binary"), "content")).otherwise(F.col("content"))
        joined = (parts.where("torn").groupBy("path", "owner")
                  .agg(F.array_sort(F.collect_list(F.struct("start", piece.alias("piece")))).alias("pieces"))
                  .select("path", F.col("owner").alias("start"),
                          F.aggregate("pieces", F.lit(b""), lambda s, x: F.concat(s, x["piece"])).alias("content")))
        content = parts.where("torn is null").select("path", "start", "content").union(joined)
    return content.mapInArrow(_records, "path string, start long, type string, record_id string, refers_to string, "
                                        "uri string, digest string, payload binary")
