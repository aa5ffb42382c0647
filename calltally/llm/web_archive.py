"""Writes pages to WARC archives, rewrites archives so that each record can be read alone, and reads them back.

Many archives are one gzip stream over the whole file, so a record can only be reached by inflating all before it. The
normaliser inflates such a stream once, in pieces, writes every record as a gzip member of its own, and lists each
member's offset, length and record id in an index file beside it.

Tasks write under the shared folder with names of their own; only files that a finished task reports are read later,
so a task that runs twice does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import stored, table
from calltally.session import new_run_dir

#: Inflated bytes after which a new archive begins, and bytes read at once.
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, row: int, url: str | None, payload: bytes, refers_to: tuple | None, date: str) -> bytes:
    """A response, or a revisit of the record ``refers_to`` (page id, row), which leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda p, r: f"<urn:page:{'' if p is None else p}:{r}>"
    head = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": name(page_id, row), "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").splitlines()), "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(*refers_to)}
    else:
        block += payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _arrow_uri(path: str) -> str:
    """Spark's name for a place as Arrow calls it: S3 connectors share one scheme, and DBFS is mounted as a folder."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"/dbfs/{rest.lstrip('/')}" if scheme == "dbfs" and colon else path


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_arrow_uri(path))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives that are one gzip stream each; returns their paths.

    Of records with equal payloads of ``min_bytes`` or more, the one with the largest page_id is a response and the
    others revisit it; of repeated ids one row is. Null html is an empty payload, a null url is ``about:blank``.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html"), F.monotonically_increasing_id().alias("row"), F.sha1(html).alias("sha1"), F.octet_length(html).alias("size"))
    firsts = stored(
        rows.filter(F.col("size") >= min_bytes).groupBy("sha1").agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("sha1", "first"), "first_pages")
    marked = rows.join(firsts, "sha1", "left").select(
        "page_id", "url", "html", "row", F.when((F.col("first.row") != F.col("row")) & (F.col("size") >= min_bytes), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    system, local = _opened(path)
                    system.create_dir(local.rpartition("/")[0])
                    sink = system.open_output_stream(local, compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", mtime=0)
                first = page["first"] and (page["first"]["page_id"], page["first"]["row"])
                size += out.write(_record(page["page_id"], page["row"], page["url"], page["html"], first, date))
                if size >= ARCHIVE_BYTES:
                    out.close()
                    sink.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(marked.mapInArrow(run, "path string"), "archives")


def inflated(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The inflated bytes of a gzip file, of one member or many, piece by piece."""
    stream = zlib.decompressobj(31)
    while data := read(PIECE):
        while data:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(data, PIECE)
            while stream.unconsumed_tail:
                yield stream.decompress(stream.unconsumed_tail, PIECE)
            data = stream.unused_data
    if not stream.eof:
        raise ValueError("the archive ends inside a gzip stream")


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records, each with the blank lines that close it."""
    held = bytearray()
    need, at = 0, 0
    for piece in pieces:
        held += piece
        while True:
            if not need:
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    at = max(0, len(held) - 3)
                    break
                need = end + 8 + int(_fields(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = at = 0
    if held:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive of ``archives`` (path) with one gzip member a record; returns path and index.

    The index file has a line for each record: offset, length and record id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, source = _opened(path)
                stem = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex}"
                target, index = _opened(f"{stem}.warc.gz")[1], _opened(f"{stem}.idx")[1]
                with (system.open_input_stream(source, compression=None) as read, system.open_output_stream(target, compression=None) as out,
                      system.open_output_stream(index) as lines):
                    offset = 0
                    for record in records(inflated(read.read)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        name = _fields(record[: record.index(b"\r\n\r\n")])["warc-record-id"]
                        lines.write(f"{offset} {len(member)} {name}\n".encode())
                        offset += len(member)
                yield pa.RecordBatch.from_pydict({"path": [f"{stem}.warc.gz"], "index": [f"{stem}.idx"]})

    return stored(archives.repartition(max(1, archives.count())).mapInArrow(run, "path string, index string"), "normalised_archives")


def parse_record(record: bytes) -> dict:
    """A record's page, and its payload's length and digest; a response is checked against the digest it states."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        payload = b""
    elif f"sha1:{_digest(payload)}" != fields["warc-payload-digest"]:
        raise ValueError(f"{fields['warc-record-id']} does not hold the payload that it states")
    page = lambda name: int(name.split(":")[2]) if name and name.split(":")[2] else None
    return {
        "page_id": page(fields["warc-record-id"]), "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"), "record_type": fields["warc-type"],
        "refers_to": page(fields.get("warc-refers-to")),
    }


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """One record of a normalised archive, by its place in the index."""
    file.seek(offset)
    return gzip.decompress(file.read(length))


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of normalised archives (path, index)."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch.column("path").to_pylist(), batch.column("index").to_pylist(), strict=True):
                system, local = _opened(path)
                with system.open_input_stream(_opened(index)[1]) as lines:
                    places = [line.split(b" ", 2)[:2] for line in lines.read().splitlines()]
                with system.open_input_file(local) as file:
                    for i in range(0, len(places), 1000):
                        found = [parse_record(read_member(file, int(a), int(n))) for a, n in places[i : i + 1000]]
                        yield pa.RecordBatch.from_pylist(found, schema=schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, READ)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and list the records that they then hold."""
    archives = write_archives(table(spark, data_dir, "pages").select("page_id", "url", "html"), new_run_dir(spark, "warc"))
    return read_archives(normalise_archives(archives))
