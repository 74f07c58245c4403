"""Align the tokens of two tokenizers and count, over the whole corpus, which ids go together.

Both tokenizers cut the same bytes, so the places where both end a token divide a text
into groups, and tokens that share bytes are linked.  How many documents link an id pair
is counted by external spilling:

1. Tasks tokenise documents and collect records (id pair, document).  Once they hold some
   eight million links, they sort them and store them as a run: compressed pieces, one for
   each radix partition of the first tokenizer's ids, with the run's own count of each pair.
2. One task per partition merges the runs' pieces with a heap.  Pairs arrive in order of the
   first tokenizer's id, so each id's highest count is known as soon as its last pair is, and
   the totals stream back to the runs in the order of their pairs.
3. Each run hands its totals to its documents.

Only pairs that a run has already counted are shuffled, once per run.  So an id pair that every
document holds costs no more than a rare one, and no task holds more than a run or a
partition's compressed pieces.

Defined cases: NULL and empty texts, and texts that the second tokenizer can't give back
byte for byte, have no tokens, zero counts and an empty checksum; repeated rows count as
often as they occur; an empty table stays empty.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstar.llm.byte_tokens import encoder, read_ranks
from tillstar.sources.storage import store_and_read

RUN_LINKS = 1 << 23
BATCH_CHARS = 1 << 21
_B_BITS = 16  # ids of the second tokenizer
_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                       ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_PIECE = pa.struct([("part", pa.int32()), ("pairs", pa.binary())])
_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
_RUN = (f"run long, documents array<struct<{_COUNTS.replace(' long', ': long')}, groups_sha256: string>>, "
        "pieces array<struct<part: int, pairs: binary>>, records binary")


def _packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of numbers below 2**32, compressed byte by byte of their places."""
    planes = [np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T) for c in columns]
    return zstandard.compress(b"".join(p.tobytes() for p in planes), 1)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]


class _Aligner:
    """Tokenises texts both ways and lays the tokens side by side."""

    def __init__(self, ranks: dict[bytes, int], pieces_model: bytes):
        self.a = encoder(ranks)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        self.b = SentencePieceProcessor(model_proto=pieces_model)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(k)]]
        self.b_sizes = np.array([len(token) for token in self.b_bytes], np.int64)
        self.size = max(len(self.a_sizes), len(self.b_bytes))
        self.names = [b"%d%c" % (k, mark) for mark in b",|;" for k in range(self.size)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, list[int]]:
        if text:
            spaced, found = " " + text, self.b.encode(text, num_threads=1)
            if b"".join(map(self.b_bytes.__getitem__, found)) == spaced.encode():
                return self.a.encode_to_numpy(spaced, disallowed_special=()), found
        return np.zeros(0, np.uint32), []

    def align(self, texts: list[str | None]):
        """Counts of each text (tokens of both, groups, links), checksums, and all links (text, id, id)."""
        tokens = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1))
        a = np.concatenate([np.zeros(0, np.int64), *[t[0] for t in tokens]]).astype(np.int64)
        b = np.fromiter((k for t in tokens for k in t[1]), np.int64, n_b.sum())
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        marks = np.zeros(a_ends[-1] + 1 if len(a) else 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        # A range between neighbouring ends lies in one token of each side: that is a link.
        cuts = np.flatnonzero(marks)
        kinds = marks[cuts]
        links_a, links_b = np.cumsum(kinds & 1) - (kinds & 1), np.cumsum(kinds >> 1) - (kinds >> 1)
        text_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        owner = np.searchsorted(text_ends, cuts)
        group_ends = cuts[kinds == 3]
        counts = (n_a, n_b, np.bincount(owner[kinds == 3], minlength=len(texts)), np.bincount(owner, minlength=len(texts)))
        return counts, self._checksums(a, b, a_ends, b_ends, group_ends, n_a + n_b), (owner, a[links_a], b[links_b])

    def _checksums(self, a, b, a_ends, b_ends, group_ends, sizes) -> list[str]:
        """Per text the checksum of its groups, written as ``a1,a2|b1;a3|b2``."""
        a_groups, b_groups = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(b_groups, a_groups)] = a + self.size * (a_ends == group_ends[a_groups])
        codes[np.arange(len(b)) + np.searchsorted(a_groups, b_groups, "right")] = (
            b + 2 * self.size * (b_ends == group_ends[b_groups]))
        out, start = [], 0
        for size in sizes.tolist():
            written = b"".join(map(self.names.__getitem__, codes[start:start + size].tolist()))
            out.append(sha256(written[:-1]).hexdigest() if size else "")
            start += size
        return out


def _run_of(run: int, documents: list[pa.Array], links: list[np.ndarray], parts: int, place: np.ndarray) -> pa.RecordBatch:
    """Sort a run's links by pair and document, and cut its pairs by partition."""
    found, times = np.unique(np.concatenate(links), return_counts=True)
    pairs, n = np.unique(found >> np.uint64(24), return_counts=True)
    sides = (pairs >> np.uint64(_B_BITS)).astype(np.int64)
    limits = np.searchsorted(sides, np.arange(parts + 1) * -(-len(place) // parts))
    pieces = [{"part": part, "pairs": _packed(sides[x:y], pairs[x:y] & np.uint64((1 << _B_BITS) - 1), n[x:y])}
              for part, (x, y) in enumerate(zip(limits[:-1], limits[1:])) if x < y]
    joined = pa.concat_arrays(documents)
    return pa.RecordBatch.from_arrays(
        [pa.array([run]), pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), joined),
         pa.array([pieces], pa.list_(_PIECE)), pa.array([_packed(found & np.uint64((1 << 24) - 1), times)])],
        names=["run", "documents", "pieces", "records"])


def _runs(ranks: dict[bytes, int], pieces_model: bytes, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(ranks, pieces_model)
        ids = np.arange(len(aligner.a_sizes))
        # Ids in order of their partition (the last digit in base ``parts``), then of the digits before.
        place = ids % parts * -(-len(ids) // parts) + ids // parts
        number, documents, links = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            start = 0
            while start < len(batch):
                sizes = np.cumsum([len(t.as_py() or "") for t in batch.column("text").slice(start, 1000)])
                piece = batch.slice(start, max(1, int(np.searchsorted(sizes, BATCH_CHARS))))
                start += len(piece)
                counts, checksums, (owner, a, b) = aligner.align(piece.column("text").to_pylist())
                owner = owner + sum(map(len, documents))
                documents.append(pa.StructArray.from_arrays(
                    [piece.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(checksums, pa.string())],
                    fields=list(_DOCUMENT)))
                links.append(((place[a] << _B_BITS | b) << 24 | owner).astype(np.uint64))
                if sum(map(len, links)) >= RUN_LINKS or sum(map(len, documents)) > (1 << 24) - 2000:
                    yield _run_of(number, documents, links, parts, place)
                    number, documents, links = number + 1, [], []
        if documents:
            yield _run_of(number, documents, links, parts, place)
    return run


def _entries(run: int, data: bytes) -> Iterator[tuple[int, int, int, int]]:
    sides, others, counts = _unpacked(data, 3)
    for at in range(0, len(sides), 4096):
        part = slice(at, at + 4096)
        yield from zip(sides[part].tolist(), others[part].tolist(), [run] * 4096, counts[part].tolist())


def _merged(group: pa.Table) -> pa.Table:
    """Merge the pieces of one partition; per run the total of each of its pairs, in their order.

    A total is doubled, plus one if no pair of the same first id has a higher one.
    """
    totals = [array("Q") for _ in range(len(group))]
    ordered = heapq.merge(*[_entries(k, data.as_py()) for k, data in enumerate(group.column("pairs"))])
    for _, side in groupby(ordered, itemgetter(0)):
        counted = []
        for _, pair in groupby(side, itemgetter(1)):
            holders = list(pair)
            counted.append((sum(h[3] for h in holders), holders))
        most = max(total for total, _ in counted)
        for total, holders in counted:
            for _, _, run, _ in holders:
                totals[run].append(2 * total + (total == most))
    return pa.table({"run": group.column("run"), "part": group.column("part"),
                     "totals": pa.array([zstandard.compress(t.tobytes(), 1) for t in totals], pa.binary())})


def _handed_out(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """A run's documents with what the totals of their links add up to."""
    documents = runs.column("documents").combine_chunks().flatten()
    by_part = dict(zip(totals.column("part").to_pylist(), totals.column("totals").to_pylist()))
    best = sums = np.zeros(len(documents), np.int64)
    records, pieces = runs.column("records")[0].as_py(), runs.column("pieces")[0].as_py()
    if pieces:
        owner, times = _unpacked(records, 2).astype(np.int64)
        n = np.concatenate([_unpacked(piece["pairs"], 3)[2] for piece in pieces])
        total = np.repeat(np.concatenate([np.frombuffer(zstandard.decompress(by_part[piece["part"]]), np.uint64)
                                          for piece in pieces]).astype(np.int64), n)
        order = np.argsort(owner, kind="stable")
        stops = np.searchsorted(owner[order], np.arange(len(documents) + 1))
        sums, best = (np.diff(np.concatenate([[0], np.cumsum(values[order])])[stops])
                      for values in ((total >> 1) * times, (total & 1) * times))
    fields = {field.name: documents.field(k) for k, field in enumerate(_DOCUMENT)}
    return pa.table({**fields, "n_best": pa.array(best, pa.int64()), "count_sum": pa.array(sums, pa.int64())})


def align_tokens(documents: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Alignment counts of every row of ``documents`` (``doc_id``, ``text``).

    Columns: ``doc_id``; tokens of either side ``n_a, n_b``; ``n_groups``; ``n_links``; a checksum
    ``groups_sha256`` of the groups; ``n_best``, the links whose pair is the most common one of its
    first id (ties included); and ``count_sum``, the number of documents with the same pair summed
    over all links.  The first tokenizer is a byte-level BPE given as ranks, the second a
    SentencePiece model that puts a space before each text.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    make = _runs(read_ranks(ranks_file), Path(pieces_file).read_bytes(), parts)
    runs = store_and_read(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(make, _RUN),
                          "alignment-runs")
    totals = (runs.select("run", F.explode("pieces").alias("piece")).select("run", "piece.part", "piece.pairs")
              .repartition(parts, "part").groupBy("part").applyInArrow(_merged, "run long, part int, totals binary"))
    return runs.groupBy("run").cogroup(totals.groupBy("run")).applyInArrow(
        _handed_out, f"{_COUNTS}, groups_sha256 string, n_best long, count_sum long")
