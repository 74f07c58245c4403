"""Token ids of whole documents in compressed binary files, written and read in parallel.

Documents are range-partitioned and sorted by id, tokenised by their distinct
words (white space always separates tokens) and written as one file per
partition, in ascending ``doc_id`` order over all files.  A file is a sequence
of sections of some 16 million ids.  A section holds the documents' ids and
lengths, the frequency table and the blocks of :mod:`tillstar.llm.id_coder`.

Defined cases: a NULL or empty text is the end id alone; rows without ``doc_id``
come first; repeated rows are written as often as they occur; an empty table
gives no documents.  Other columns are not read.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.byte_tokens import WordEncoder
from tillstar.llm.files import open_file, whole_file
from tillstar.llm.id_coder import frequencies, pack, unpack
from tillstar.sources.storage import new_run_dir, store_and_read

SECTION = 1 << 24
PIECE_TEXT = 24 << 20  # bytes tokenised at a time
_HEAD = "<4sIIQ"
_BLOCK = np.dtype([("ids", "<u4"), ("checksum", "<u4"), ("bytes", "<u4")])


def _token_ids(texts: pa.StringArray, tokenizer: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with its end id, and the number of ids of each text."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    flat, sizes = tokenizer.encode(coded.dictionary)
    flat, sizes = np.append(flat, end_id).astype(np.uint16), np.append(sizes, 1)  # the last word ends a document
    stops = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    numbers = np.insert(coded.indices.to_numpy(), stops, len(sizes) - 1)
    starts, counts = np.cumsum(sizes) - sizes, sizes[numbers]
    ends = np.cumsum(counts)
    places = np.repeat(starts[numbers] - ends + counts, counts)
    places += np.arange(len(places))
    return flat[places], np.diff(ends[stops + np.arange(len(stops))], prepend=0)


def _write_section(out, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
    shares = frequencies(ids)
    blocks = pack(ids, shares)
    table = np.array([(n, checksum, len(coded)) for n, checksum, coded in blocks], _BLOCK)
    known = np.array(doc_ids.is_valid(), bool)
    keys = np.array(doc_ids.fill_null(0), np.int64)
    head = zlib.compress(b"".join([known.tobytes(), keys.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(),
                                   shares.astype("<u4").tobytes(), table.tobytes()]))
    out.write(struct.pack(_HEAD, b"TIDS", len(sizes), len(table), len(head)))
    out.write(head)
    for _, _, coded in blocks:
        out.write(coded)


def read_sections(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, numbers of token ids and the joined token ids of each section of a file."""
    with open_file(path) as source:
        while start := source.read(struct.calcsize(_HEAD)):
            magic, documents, blocks, size = struct.unpack(_HEAD, start)
            if magic != b"TIDS":
                raise ValueError(f"{path} is not a token file")
            head = zlib.decompress(source.read(size))
            parts, at = [], 0
            for kind, count in ((np.dtype(bool), documents), (np.dtype("<i8"), documents),
                                (np.dtype("<i8"), documents), (np.dtype("<u4"), 1 << 16), (_BLOCK, blocks)):
                parts.append(np.frombuffer(head, kind, count, at))
                at += kind.itemsize * count
            known, keys, sizes, shares, table = parts
            coded = [(int(n), int(checksum), source.read(int(length))) for n, checksum, length in table]
            yield pa.array(keys, pa.int64(), mask=~known), sizes, unpack(coded, shares.astype(np.int64))


def _writer(folder: str, tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; sharing out words costs more than it saves
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.ids"
        tokenizer = WordEncoder(tokenizer_json)
        documents = total = 0
        with whole_file(path) as out:
            held: list = []

            def flush():
                _write_section(out, pa.concat_arrays([h[0] for h in held]),
                               np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]))
                held.clear()

            for batch in batches:
                step = max(1, len(batch) * PIECE_TEXT // max(batch.nbytes, PIECE_TEXT))
                for k in range(0, len(batch), step):
                    piece = batch.slice(k, step)
                    ids, sizes = _token_ids(piece.column("text"), tokenizer, end_id)
                    held.append((piece.column("doc_id"), sizes, ids))
                    documents, total = documents + len(sizes), total + len(ids)
                    if sum(len(h[2]) for h in held) >= SECTION:
                        flush()
            if held:
                flush()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [documents],
                                          "ids": [total]})
    return run


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token ids of ``documents`` (``doc_id``, ``text``); one row per file.

    Columns ``part, path, documents, ids, start``: ``start`` counts the ids in
    all files before.  The ids of the tokenizer and ``end_id`` must be below 65536.
    """
    folder = new_run_dir(documents.sparkSession, "token-files")
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = store_and_read(ordered.mapInArrow(
        _writer(folder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id),
        "part long, path string, documents long, ids long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            for doc_ids, sizes, ids in read_sections(path):
                wide = ids.astype("<u4")
                ends = np.cumsum(sizes)
                checksums = [zlib.crc32(wide[end - size:end]) for size, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(start + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(checksums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                start += len(ids)


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode files listed by :func:`write_token_files`; one row per document.

    ``start`` counts the ids of all documents before, ``n_tokens`` the
    document's own, and ``ids_crc32`` is the checksum of these as little-endian
    unsigned 32-bit integers.
    """
    count = max(1, files.count())
    return files.select("part", "path", "start").repartitionByRange(count, "part").mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, ids_crc32 long")
