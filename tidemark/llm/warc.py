"""WARC archives: writing web pages, and normalising archives that are one gzip stream.

Some crawlers compress a whole archive as one gzip stream, so that nothing in it
can be read without inflating all that comes before.  ``normalise`` inflates such
a stream once, writes every record as a gzip member of its own, and puts an index
of the members' offsets beside the new archive.  Any record can then be read alone.

Archives are read and written by the tasks through ``pyarrow.fs``, so folders may
lie in any store that it and all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "path string, offset long, length long, record_id string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:x-page:").rstrip(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC records state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the page, or a revisit record that refers to another page's."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() and c != " " else "%20" for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": _record_uri(refers_to)}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def read_head(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]]:
    """The next record's header, as it stands and by lower-case field name; empty at the end."""
    lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def unrepeated(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``, the page that has the same payload.

    Of pages with equal html of at least ``least_bytes`` bytes the one with the
    largest id stays a page of its own (``refers_to`` null).  A null html is empty.
    Only payloads that occur more than once are joined, by their SHA-256.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"))
    key = F.sha2("html", 256)
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy(key.alias("payload")).agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    joined = pages.join(repeated.where("n > 1").select("payload", "kept"), key == F.col("payload"), "left")
    return joined.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page into archives of one gzip stream each; returns their ``path``.

    ``pages`` is as ``unrepeated`` returns it.  A new archive begins after about
    ``archive_bytes`` of records.  Names carry the task attempt, so a task that runs
    again writes other files and only those of the attempt that succeeded are
    returned.  Compute the result once (checkpoint it) before using it twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        number, written, out, raw = 0, 0, None, None
        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name = f"{TaskContext.get().taskAttemptId()}-{number}.warc.gz"
                    raw = store.open_output_stream(f"{root}/{name}", compression=None)
                    out, written = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0), 0
                written += out.write(page_record(*(value.as_py() for value in row), date))
                if written >= archive_bytes:
                    out.close(), raw.close()
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
                    number, out = number + 1, None
        if out is not None:
            out.close(), raw.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string")


def normalise_stream(source: io.BufferedIOBase, target: io.BufferedIOBase) -> Iterator[tuple[int, int, str]]:
    """Copy the records of an inflated archive, each as a gzip member; yields offset, length and record id.

    Holds a piece of a record at a time, however long the record is.
    """
    offset = 0
    while True:
        head, fields = read_head(source)
        if not head:
            return
        if not fields:
            continue  # blank lines between records
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        length, left = target.write(member.compress(head)), int(fields["content-length"])
        while left:
            piece = source.read(min(left, _CHUNK))
            if not piece:
                raise EOFError(f"record {fields.get('warc-record-id')} ends early")
            length += target.write(member.compress(piece))
            left -= len(piece)
        length += target.write(member.compress(b"\r\n\r\n") + member.flush())
        yield offset, length, fields.get("warc-record-id", "")
        offset += length


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with a gzip member per record, and return the members' index.

    Beside each new archive, ``<name>.idx`` has a line with offset, length and
    record id for each record.  Retries are handled as in ``write_archives``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        number = 0
        for path in (path.as_py() for batch in batches for path in batch["path"]):
            name = f"{TaskContext.get().taskAttemptId()}-{number}.warc.gz"
            number += 1
            old_store, old_path = _open(path)
            with (
                old_store.open_input_stream(old_path, compression=None, buffer_size=_CHUNK) as packed,
                io.BufferedReader(gzip.GzipFile(fileobj=packed), _CHUNK) as source,
                store.open_output_stream(f"{root}/{name}", compression=None, buffer_size=_CHUNK) as target,
                store.open_output_stream(f"{root}/{name}.idx", compression=None, buffer_size=_CHUNK) as index,
            ):
                rows = []
                for offset, length, record in normalise_stream(source, target):
                    index.write(f"{offset} {length} {record}\n".encode())
                    rows.append((f"{folder}/{name}", offset, length, record))
                    if len(rows) == 10_000:
                        yield _index_rows(rows)
                        rows = []
                if rows:
                    yield _index_rows(rows)

    return archives.select("path").mapInArrow(rewrite, INDEX)


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("path", "offset", "length", "record_id"), map(list, zip(*rows)))))


def parse_record(member: bytes) -> dict:
    """What one gzip member says of its page, as in ``RECORDS``.

    The size and digest of a response are taken from its payload, those of a
    revisit from its header.
    """
    stream = io.BytesIO(gzip.decompress(member))
    _, fields = read_head(stream)
    block = stream.read(int(fields["content-length"]))
    head, _, payload = block.partition(b"\r\n\r\n")
    record = {"page_id": _page_id(fields["warc-record-id"]), "record_type": fields["warc-type"], "refers_to": _page_id(fields.get("warc-refers-to"))}
    if record["record_type"] == "response":
        return record | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
    size = next(line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return record | {"payload_bytes": int(size.split(b":")[1]), "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}


def read_pages(index: DataFrame) -> DataFrame:
    """The records that index rows point at, each read by its offset."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            found = []
            for path, offset, length in zip(*(batch[name].to_pylist() for name in ("path", "offset", "length"))):
                if path != opened:
                    store, inner = _open(path)
                    opened, file = path, store.open_input_file(inner)
                file.seek(offset)
                found.append(parse_record(file.read(length)))
            yield pa.RecordBatch.from_pylist(found, pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return index.select("path", "offset", "length").mapInArrow(read, RECORDS)
