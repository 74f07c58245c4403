"""Web archives: write pages as WARC records, make whole-file gzip archives seekable, read them.

Archives are often compressed as one gzip stream, so a record can't be reached
without inflating everything before it.  :func:`normalise` inflates such a
stream once, writes every record as a gzip member of its own and puts an index
of offsets beside the file.  Archives are handled in parallel, records one at a
time.

Of equal payloads the page with the largest ``page_id`` is stored in full as a
``response``; the others are ``revisit`` records that name it and keep only the
HTTP header.

Defined cases: a NULL page is an empty payload; a row without ``page_id`` is
always a response with no id; a NULL ``url`` is left out of the record; repeated
rows point to each other's id only if another row bears a larger one; an empty
table gives archives without records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.files import open_file, whole_file
from tillstar.sources.storage import new_run_dir, store_and_read

_FILES = "path string, records long"
_RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
            "url string")


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(digits[1]) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit of page ``refers_to`` unless that is None."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_urn(page_id)}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = _page_urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and the whole bytes of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = {name.strip().lower(): value.strip() for name, _, value in
                  (field.decode("utf-8", "replace").partition(":") for field in lines[1:])}
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the archive ends inside a record")
        yield fields, b"".join(lines) + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with whole_file(path) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0) as stream:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    stream.write(record(row[0], row[1], (row[2] or "").encode(), row[3]))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
    return run


def write_archives(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as archives of one gzip stream each; one row per file."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    repeated = store_and_read(
        pages.filter(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_payload)
        .groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        "warc-repeated")
    refers_to = F.when(F.col("page_id") < F.col("first"), F.col("first"))
    folder = new_run_dir(pages.sparkSession, "warc-streams")
    return store_and_read(pages.join(repeated, "sha1", "left").select(
        "page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(_writer(folder), _FILES), "warc-streams")


def _one_by_one(files: DataFrame) -> DataFrame:
    """A task for every file."""
    return files.repartitionByRange(max(1, files.count()), "path")


def _normaliser(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                target, at, count = f"{folder}/{path.rpartition('/')[2]}", 0, 0
                with (open_file(path) as source, gzip.GzipFile(fileobj=source) as stream,
                      whole_file(target) as out, whole_file(f"{target}.index") as index):
                    for fields, whole in records(stream):
                        member = gzip.compress(whole, 6, mtime=0)
                        out.write(member)
                        index.write(f"{at}\t{len(member)}\t{fields.get('warc-record-id', '')}\n".encode())
                        at, count = at + len(member), count + 1
                yield pa.RecordBatch.from_pydict({"path": [target], "records": [count]})
    return run


def normalise(files: DataFrame) -> DataFrame:
    """Rewrite archives (column ``path``) with a gzip member per record and an index; one row per new file.

    The index is a text file named like the archive with ``.index`` added: offset,
    length and record id of each member, separated by tabs.  An archive that ends
    inside a record fails.
    """
    folder = new_run_dir(files.sparkSession, "warc-members")
    return store_and_read(_one_by_one(files.select("path")).mapInArrow(_normaliser(folder), _FILES), "warc-members")


def read_member(archive: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of the record at ``offset``."""
    archive.seek(offset)
    whole = zlib.decompress(archive.read(length), 31)
    head, _, block = whole.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    both = [{n.strip().lower(): v.strip() for n, _, v in
             (line.partition(":") for line in part.decode("utf-8", "replace").split("\r\n")[1:])}
            for part in (head, http)]
    return both[0], both[1], payload


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            with open_file(f"{path}.index") as index, open_file(path) as archive:
                for line in index.read().decode().splitlines():
                    offset, length, _ = line.split("\t")
                    warc, http, payload = read_member(archive, int(offset), int(length))
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if warc["warc-type"] == "response" and digest != base64.b32encode(
                            hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"{path} is damaged at {offset}")
                    rows.append((_page_id(warc["warc-record-id"]), int(http["content-length"]), digest,
                                 warc["warc-type"], _page_id(warc.get("warc-refers-to")), warc.get("warc-target-uri")))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of normalised archives, reached through their indexes.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) are those of the
    full payload for revisits too.
    """
    return _one_by_one(files.select("path")).mapInArrow(_reader, _RECORDS)
