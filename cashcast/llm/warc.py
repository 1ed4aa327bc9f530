"""Writes web pages as WARC archives in shards, and reads the archives back.

The writer is deterministic: rows are dealt to shards of bounded size by ranges of the id whose
limits follow from the ids alone, and sorted, and every record is compressed on its own with fixed
settings.  A shard rolls to a new file once ``file_bytes`` compressed bytes are reached.
Each file gets a temporary name and its final one when it is complete; a task that is run
again writes the same file once more.  The manifest, a small Parquet table of the files with
their sizes, digests and ids, is written last, and readers take only the files it names.

Of pages with equal payloads of at least ``least`` bytes, the one with the smallest id is
stored as a response; the others are revisits that refer to it and have no payload.  Headers,
lengths and digests are made anew.  A null payload is empty.  Rows with a null id are last and
always responses.  Rows that share an id are pages of their own, each judged by its payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.llm.common import blocks, read_table, shared_folder, stored

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SHARDS_PER_RANGE = 1000
_FILES = "file string, shard int, n_records long, n_bytes long, sha256 string, first_id long, last_id long"
_RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One compressed WARC/1.1 record; a revisit if ``first``, the id of the page with the same payload, is given."""
    digest = base64.b32encode(hashlib.sha256(payload).digest()).decode().rstrip("=")
    http = HTTP % len(payload)
    body = http if first is not None else http + payload
    header = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": "sha256:" + base64.b32encode(hashlib.sha256(body).digest()).decode().rstrip("="),
        "X-Page-ID": "" if page_id is None else str(page_id),
        "X-Payload-Length": str(len(payload)),
    }
    if first is not None:
        header |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _urn(first), "X-Refers-To-Page-ID": str(first)}
    header["Content-Length"] = str(len(body))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
    return gzip.compress(text.encode() + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def _urn(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def _members(stream: BinaryIO, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The unzipped members of a file, one at a time."""
    unzip, parts, data = zlib.decompressobj(31), [], stream.read(chunk)
    while data:
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(31), []
        data = data or stream.read(chunk)
    if parts:
        raise ValueError("the archive is cut off")


def parse(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive; each one's length and block digest are checked."""
    for raw in _members(stream):
        head, _, rest = raw.partition(b"\r\n\r\n")
        h = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
        body = rest[:int(h["Content-Length"])]
        digest = base64.b32encode(hashlib.sha256(body).digest()).decode().rstrip("=")
        if rest[len(body):] != b"\r\n\r\n" or h["WARC-Block-Digest"] != f"sha256:{digest}":
            raise ValueError(f"damaged record {h['WARC-Record-ID']}")
        revisit = h["WARC-Type"] == "revisit"
        sha = h["WARC-Payload-Digest"].removeprefix("sha256:")
        yield {"page_id": int(h["X-Page-ID"]) if h["X-Page-ID"] else None, "url": h["WARC-Target-URI"],
               "payload": None if revisit else body.partition(b"\r\n\r\n")[2], "payload_bytes": int(h["X-Payload-Length"]),
               "payload_digest": base64.b32decode(sha + "=" * (-len(sha) % 8)).hex(), "record_type": h["WARC-Type"],
               "refers_to": int(h["X-Refers-To-Page-ID"]) if revisit else None}


def with_shard(dealt: DataFrame, pages: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``dealt`` with the number of the ``shard`` of each row, and how many shards there are.

    A shard holds about ``rows`` of the ``pages``, in order of the id.

    Limits come from about 50 ids for each shard that a hash chooses, so they do not depend on how
    the table is stored.  They are found within ranges of a thousand shards each, so neither the
    driver nor a task sees the ids of all shards.  Pages without id are dealt over shards of their
    own, the last ones.
    """
    ids = pages.select("page_id").where("page_id is not null")
    n, nameless = pages.agg(F.count("page_id"), F.count_if(F.col("page_id").isNull())).first()
    ranges = -(-n // (SHARDS_PER_RANGE * rows)) or 1

    def chosen(every: int) -> DataFrame:
        return ids.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)

    sample = sorted(r[0] for r in chosen(max(1, n // (50 * ranges))).collect())
    limits = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []
    number = _count_up_to(F.array(*map(F.lit, limits)).cast("array<bigint>"))

    every = max(1, rows // 50)
    per_shard = max(1, rows // every)
    starts = F.filter(F.array_sort(F.collect_list("page_id")), lambda _, i: (i > 0) & (i % per_shard == 0))
    found = chosen(every).groupBy(number.alias("range")).agg(F.array_distinct(starts).alias("starts"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over the few ranges
    shards = (pages.sparkSession.range(len(limits) + 1).select(F.col("id").cast("int").alias("range")).join(found, "range", "left")
              .withColumn("starts", F.coalesce("starts", F.array().cast("array<bigint>")))
              .withColumn("before", F.coalesce(F.sum(F.size("starts") + 1).over(earlier), F.lit(0))))
    shards = stored(shards, "archive-shards")
    total = shards.agg(F.sum(F.size("starts") + 1)).first()[0]
    last = -(-nameless // rows)
    place = F.when(F.col("page_id").isNull(), total + F.pmod(F.xxhash64("payload"), F.lit(max(last, 1)))).otherwise(
        F.col("before") + _count_up_to(F.col("starts")))
    dealt = dealt.withColumn("range", F.when(F.col("page_id").isNull(), 0).otherwise(number)).join(shards, "range")
    return dealt.withColumn("shard", place.cast("int")).drop("range", "starts", "before"), total + last


def _count_up_to(limits: F.Column) -> F.Column:
    """How many of ``limits`` are no greater than the page's id."""
    return F.size(F.filter(limits, lambda e: e <= F.col("page_id")))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _write_shard(folder: str, file_bytes: int, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        done: list[dict] = []
        out, file, reference, first = None, {}, None, None

        def finish() -> None:
            out.close()
            target = f"{path}/{file['file']}"
            if store.get_file_info(target).type == fs.FileType.NotFound:
                store.move(file["temporary"], target)
            else:
                store.delete_file(file["temporary"])  # another attempt at this task has written the same file
            done.append({k: v for k, v in file.items() if k not in ("temporary", "hash")} | {"sha256": file["hash"].hexdigest()})

        for b in blocks(batches, "payload"):
            for page, url, payload, digest, refers, shard in zip(
                    *(b.column(c) for c in ("page_id", "url", "payload", "digest", "first", "shard"))):
                page, digest = page.as_py(), digest.as_py()
                if not payload.is_valid:
                    reference = page, digest  # of the page in the next rows
                    first = refers.as_py()
                    continue
                same = reference == (page, digest)
                data = record(page, url.as_py(), payload.as_py(), first if same else None, date)
                if out is not None and file["n_bytes"] + len(data) > file_bytes:
                    finish()
                    out = None
                if out is None:
                    name = f"pages-{shard.as_py():05d}-{len(done):05d}.warc.gz"
                    temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                    file = {"file": name, "shard": shard.as_py(), "n_records": 0, "n_bytes": 0, "first_id": page,
                            "temporary": temporary, "hash": hashlib.sha256()}
                out.write(data)
                file["hash"].update(data)
                file["n_records"] += 1
                file["n_bytes"] += len(data)
                file["last_id"] = page
        if out is not None:
            finish()
        yield pa.RecordBatch.from_pylist(done, pa.schema([
            ("file", pa.string()), ("shard", pa.int32()), ("n_records", pa.int64()), ("n_bytes", pa.int64()),
            ("sha256", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64())]))
    return run


def write_archives(pages: DataFrame, folder: str, least: int = 100, rows: int = 10_000, file_bytes: int = 256_000_000,
                   date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into ``folder``, a new one, and return its manifest."""
    spark = pages.sparkSession
    store, path = _open(folder)
    store.create_dir(path)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rest = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.when(F.octet_length(payload) >= least, F.sha2(payload, 256)).alias("digest"))
    digests = rest.select("page_id", "digest").where("digest is not null")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    # The reference of a revisit is a row of its own, before that of the page, so pages are shuffled only once.
    both = rest.withColumn("first", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    dealt, shards = with_shard(both, rest, rows)
    (dealt.select("page_id", "url", "payload", "digest", "first", "shard").repartitionById(max(shards, 1), F.col("shard"))
     .sortWithinPartitions("shard", F.asc_nulls_last("page_id"), "digest", F.col("payload").isNotNull(), "url", "payload")
     .mapInArrow(_write_shard(folder, file_bytes, date), _FILES).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(_FILES).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``; revisits have no payload of their own."""
    files = spark.read.schema(_FILES).parquet(f"{folder}/manifest").select("file")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for name in (x for b in batches for x in b.column("file").to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                records = parse(stream)
                while part := list(islice(records, 500)):
                    yield pa.RecordBatch.from_pylist(part, schema)

    return files.repartition(max(1, files.count()), "file").mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in a new shared folder and return what the archives hold of each."""
    folder = f"{shared_folder(spark)}/cashcast-text/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
