"""WARC archives of web pages, one gzip member for each record.

Some tools compress a whole archive as one gzip stream, in which no record can be reached
without inflating all before it. The normaliser inflates such a stream once, piece by piece,
writes every record as a member of its own and puts an index of offsets beside the archive.

Archives are files on storage that all executors share. A task writes under a new name and
reports it; only reported files count, so a task that is repeated leaves no wrong records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

PIECE = 1 << 20
#: Payloads below this size are always stored in full.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_id string, record_type string, uri string"


def opened(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    uri = re.sub(r"^(file:)?/+", "file:///", uri).replace("s3a://", "s3://", 1)
    return pa.fs.FileSystem.from_uri(uri)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as ``page_id``, ``url``, ``payload`` (UTF-8; null is
    empty), ``digest`` and ``refers_to``: of pages with equal payloads of ``LEAST_REVISIT`` bytes or
    more, all but those with the smallest id refer to it."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(firsts.drop("n"), "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose length is that of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}
    block = http + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def fields_of(header: bytes) -> dict[str, str]:
    """Names (in lower case) and values of a header block."""
    lines = (x.partition(":") for x in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines if k}


def write_archives(pages: DataFrame, folder: str, date: str, level: int = 1) -> DataFrame:
    """``archive``: paths of archives under ``folder``, one for each partition of ``pages`` (columns of
    :func:`with_revisits`), each compressed as one stream."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = opened(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        files.create_dir(path.rpartition("/")[0])
        stream, rows = zlib.compressobj(level, wbits=31), 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    out.write(stream.compress(record(*(x.as_py() for x in row), date)))
                rows += len(batch)
            out.write(stream.flush())
        if rows:
            yield pa.record_batch([pa.array([f"{folder}/{path.rpartition('/')[2]}"])], names=["archive"])

    return stored(pages.mapInArrow(written, "archive string"), "archives")


class Inflated:
    """Reads a gzip file, of one member or many, as one stream and in bounded memory."""

    def __init__(self, source):
        self.source, self.gzip, self.rest, self.held = source, zlib.decompressobj(wbits=31), b"", b""

    def more(self) -> bool:
        if self.gzip.eof:
            self.rest, self.gzip = self.gzip.unused_data, zlib.decompressobj(wbits=31)
        self.rest = self.rest or self.source.read(PIECE)
        if not self.rest:
            return False
        self.held += self.gzip.decompress(self.rest, PIECE)
        self.rest = self.gzip.unconsumed_tail
        return True

    def header(self) -> bytes | None:
        """Up to the next empty line; None at the end."""
        self.held = self.held.lstrip(b"\r\n")
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record")
                return None
            self.held = self.held.lstrip(b"\r\n")
        out, self.held = self.held[: end + 4], self.held[end + 4 :]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self.more():
                raise ValueError("the archive ends within a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """The index of the archives named by ``archives`` (``archive``), rewritten under ``folder`` with one
    gzip member for each record: new archive, offset and length of the member, record id and type,
    and target URI. The same rows lie beside each archive, tab-separated, as ``.idx``.

    Records are copied byte for byte and never held whole. Empty archives give no rows; one that
    is cut off within a record raises an error. Null paths are left out."""

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for old in (x for batch in batches for x in batch.column(0).to_pylist()):
            name, rows, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", [], 0
            files, path = opened(name)
            files.create_dir(path.rpartition("/")[0])
            source, old_path = opened(old)
            with source.open_input_stream(old_path, compression=None) as raw, files.open_output_stream(path, compression=None) as out:
                stream = Inflated(raw)
                while header := stream.header():
                    fields, member = fields_of(header), zlib.compressobj(level, wbits=31)
                    for piece in chain([header], stream.pieces(int(fields["content-length"])), [b"\r\n\r\n"]):
                        out.write(member.compress(piece))
                    out.write(member.flush())
                    size = out.tell() - at
                    rows.append((name, at, size, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri")))
                    at += size
            with files.open_output_stream(f"{path}.idx", compression=None) as out:
                out.write("".join("\t".join("" if x is None else str(x) for x in row[1:]) + "\n" for row in rows).encode())
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3))], names=[x.split()[0] for x in INDEX.split(", ")])

    # One task for each archive: a stream can't be split.
    paths = archives.select("archive").where("archive IS NOT NULL")
    return stored(paths.repartition(max(1, paths.count())).mapInArrow(rewritten, INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (columns of :func:`normalise_archives`) points to: ``record_id``,
    ``record_type``, ``uri``, ``refers_to``, ``digest`` and ``payload_bytes`` as the header has them, and
    ``payload`` (null for revisits). Only the members asked for are read and inflated."""
    schema = pa.schema([*((c, pa.string()) for c in ("record_id", "record_type", "uri", "refers_to", "digest")), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, rows, held = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    files, path = opened(archive)
                    name, file = archive, files.open_input_file(path)
                file.seek(offset)
                header, _, rest = zlib.decompress(file.read(length), wbits=31).partition(b"\r\n\r\n")
                fields = fields_of(header)
                http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                rows.append((fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), fields.get("warc-payload-digest"), int(fields_of(http)["content-length"]), None if revisit else payload))
                held += len(payload)
                if held > 8 * PIECE:
                    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return index.select("archive", "offset", "length").mapInArrow(read, "record_id string, record_type string, uri string, refers_to string, digest string, payload_bytes long, payload binary")
