"""Web archives with a two-level capture index.

Records are gzip members of .warc.gz files. The index sorts captures by reversed-host URL key
into compressed blocks; each index file ends with a sparse directory of its blocks, and a short
list tells where each file begins. A lookup searches list, directory and block by bisection and
reads only the ranges it needs.

Tasks write files under names of their own and return what they wrote; only files that a
finished task reports are ever read, so a task may be repeated.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored, as a revisit record would save nothing.
MIN_REVISIT = 100
#: Captures in a compressed block of the index.
BLOCK = 1000
#: Bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of archives that one task reads back, about.
READ_BYTES = 16 << 20

CAPTURE = "key string, id string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that a site's pages sort together: com,example)/path?query.

    Scheme, user, fragment, a leading www and default ports don't count. Null gives ")/".
    """
    rest = (url or "").strip().partition("#")[0]
    rest = rest.partition("://")[2] or rest
    cut = min((i for i in (rest.find("/"), rest.find("?")) if i >= 0), default=len(rest))
    host, path = rest[:cut].rpartition("@")[2].lower(), rest[cut:]
    host, _, port = host.partition(":")
    host = host.removeprefix("www.")
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port not in ("", "80", "443") else "")
    return f"{key}){path if path.startswith('/') else '/' + path}".replace(" ", "%20").replace("\n", "%0A").replace("\r", "%0D").replace("\t", "%09")


def member(data: bytes) -> bytes:
    """A gzip member of its own, readable without what stands before it."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(row: dict, date: str) -> bytes:
    """A response or revisit record. A revisit has the HTTP head only, which tells the payload's length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    block = head if row["refers_to"] is not None else head + (row["payload"] or "").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{row['id']}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((row['url'] or '').split())}", f"WARC-Payload-Digest: sha256:{row['digest']}"]
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record (names in lower case; http- before those of HTTP) and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    return headers | {f"http-{k.lower()}": v.strip() for k, _, v in (x.partition(":") for x in http.decode().split("\r\n")[1:])}, payload


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for each page below `folder`, a new folder that all executors share.

    Returns the captures: `key`, `id`, `file`, `offset`, `length`. Of pages with equal payloads
    of MIN_REVISIT bytes or more, those with the smallest id are responses and the others revisit
    it. A null payload is empty. Null ids are written as "null" and are never referred to.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
            .withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256)))
    copies = (rows.where(F.col("bytes") >= MIN_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first <> last").select("digest", "first").checkpoint())  # stored, so that Spark can split the join at a hot digest
    rows = (rows.join(copies, "digest", "left")
            .withColumn("refers_to", F.expr("if(first <> id or (first is not null and id is null), first, null)").cast("string")).drop("first")
            .withColumn("id", F.coalesce(F.col("id").cast("string"), F.lit("null"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(path)
        out, name, offset = None, "", 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = member(record(row, date))
                out.write(data)
                done.append({"key": url_key(row["url"]), "id": row["id"], "file": name, "offset": offset, "length": len(data)})
                offset += len(data)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if out is not None:
            out.close()

    rows.mapInArrow(write, CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files below `folder`: `first`, `file`, and where the file's directory lies.

    The result has one row for each index file, which is a range of the sorted captures.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/index")
        store.create_dir(path)
        name, offset, directory, lines, out = f"{uuid4().hex}.idx.gz", 0, [], [], None

        def flush() -> None:
            nonlocal offset, lines
            data = member("\n".join(lines).encode())
            out.write(data)
            directory.append(f"{lines[0].partition(chr(9))[0]}\t{offset}\t{len(data)}")
            offset, lines = offset + len(data), []

        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                lines.append(f"{row['place']}\t{row['file']}\t{row['offset']}\t{row['length']}")
                if len(lines) == BLOCK:
                    flush()
        if out is not None:
            if lines:
                flush()
            data = member("\n".join(directory).encode())
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_pylist([{"first": directory[0].partition("\t")[0], "file": name, "offset": offset, "length": len(data)}])

    (captures.select(F.concat_ws(" ", "key", "id").alias("place"), "file", "offset", "length")
     .repartitionByRange("place").sortWithinPartitions("place")
     .mapInArrow(write, "first string, file string, offset long, length long").write.parquet(f"{folder}/files"))
    return captures.sparkSession.read.parquet(f"{folder}/files")


class Reader:
    """Finds captures in an index and reads their records, a range at a time."""

    def __init__(self, folder: str, files: list[tuple[str, str, int, int]]):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.files = sorted(files)
        self.firsts = [x[0] for x in self.files]
        self.open = lru_cache(64)(lambda name: self.store.open_input_file(f"{self.path}/{name}"))
        self.lines = lru_cache(4)(lambda name, offset, length: self.read(name, offset, length).decode().split("\n"))

    def read(self, name: str, offset: int, length: int) -> bytes:
        file = self.open(name)
        file.seek(offset)
        return zlib.decompress(file.read(length), 31)

    def find(self, place: str, every: bool = False) -> Iterator[tuple[str, str, int, int]]:
        """Captures at exactly this place, or all that begin with it."""
        fits = (lambda x: x.startswith(place)) if every else (lambda x: x == place)
        for first, name, offset, length in self.files[max(0, bisect_left(self.firsts, place) - 1):]:
            if first > place and not fits(first):
                return
            blocks = [line.split("\t") for line in self.lines(f"index/{name}", offset, length)]
            for begin, at, size in blocks[max(0, bisect_left(blocks, place, key=lambda x: x[0]) - 1):]:
                if begin > place and not fits(begin):
                    return
                lines = self.lines(f"index/{name}", int(at), int(size))
                for line in lines[bisect_left(lines, place, key=lambda x: x.partition("\t")[0]):]:
                    found, file, start, size_ = line.split("\t")
                    if not fits(found):
                        return
                    yield found, file, int(start), int(size_)


def lookup(folder: str, files: DataFrame, wanted: DataFrame, url: str = "url", key: str | None = None, tasks: int | None = None) -> DataFrame:
    """Find captures through the index and read their records.

    `wanted` has a URL and, with `key`, a page's id; without it all captures of the URL are found.
    Returns `id`, `url`, `payload` (null for a revisit), `payload_bytes`, `payload_digest`,
    `record_type` and `refers_to`. Repeated requests count once; what isn't archived is left out.
    `tasks` is the number of tasks that read; by default Spark chooses it by the size of the
    requests, which says little about that of the records.
    """
    held = files.sparkSession.sparkContext.broadcast([tuple(r) for r in files.select("first", "file", "offset", "length").collect()])  # a row for each index file

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [f"{url_key(u)} {'' if key is None else 'null' if i is None else i}" for u, i in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.string())], names=["place"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder, held.value)
        for batch in batches:
            rows, size = [], 0
            for place in batch["place"].to_pylist():
                for _, file, offset, length in reader.find(place, key is None):
                    headers, payload = parse_record(reader.read(f"archives/{file}", offset, length))
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{file} is damaged at {offset}")
                    rows.append((headers["warc-record-id"][10:-1], headers["warc-target-uri"], None if revisit else payload.decode(),
                                 int(headers["http-content-length"]), digest, headers["warc-type"], headers["warc-refers-to"][10:-1] if revisit else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    names = ["id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    places = wanted.select(F.col(url).cast("string"), (F.col(key) if key else F.lit(None)).cast("string").alias("_id")).mapInArrow(keys, "place string")
    places = places.distinct()
    dealt = places.repartitionByRange(tasks, "place") if tasks else places.repartitionByRange("place")
    return (dealt.sortWithinPartitions("place")
            .mapInArrow(read, "id string, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to string"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages below spark.checkpoint.dir, index them, and read every record back through the index."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = f"{(spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()).rstrip('/')}/warc-{uuid4().hex}"
    captures = write_archives(pages, folder)
    size = captures.agg(F.sum("length")).first()[0] or 0
    return (lookup(folder, write_index(captures, folder), pages, key="page_id", tasks=1 + size // READ_BYTES)
            .select(F.expr("try_cast(id as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")))
