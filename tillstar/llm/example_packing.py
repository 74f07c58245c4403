"""Pack training examples into sequences under three limits at once.

A sequence has room for so many tokens, so many segments and so many tokens that bear loss.
Vector bin packing fills one sequence at a time: of the examples that fit into what is left of
all three, it takes the one whose demands have the largest dot product with that room, each
measured in shares of its limit.  So what is plentiful is spent first, and the limits run out
together.  Only when no whole example fits is one cut to fill the gap.

A sequence that still can't be filled is cut back to a power of two, a length that needs no
padding, and what is cut off is packed again.  Tasks pack their own documents, in pools of
some eight million tokens; no text is shuffled.

Defined cases: a NULL or empty text is its end id alone; repeated rows are packed as often as
they occur; an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.byte_tokens import encoder, read_ranks

POOL_TOKENS = 1 << 23


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class _Pool:
    """Ranges of examples that wait, grouped by their demands: tokens and tokens with loss."""

    def __init__(self, prompts: list[int]):
        self.prompts = prompts
        self.kinds: dict[tuple[int, int], int] = {}
        self.waiting: list[list[tuple[int, int, int]]] = []
        self.tokens = self.loss = self.count = np.zeros(0, np.int64)

    def add(self, example: int, start: int, stop: int) -> None:
        demand = (stop - start, max(0, stop - max(start, self.prompts[example])))
        kind = self.kinds.setdefault(demand, len(self.waiting))
        if kind == len(self.waiting):
            self.waiting.append([])
            if kind == len(self.count):
                self.tokens, self.loss, self.count = (
                    np.append(c, np.zeros(len(c) + 64, np.int64)) for c in (self.tokens, self.loss, self.count))
            self.tokens[kind], self.loss[kind] = demand
        self.waiting[kind].append((example, start, stop))
        self.count[kind] += 1

    def take(self, kind: int) -> tuple[int, int, int]:
        self.count[kind] -= 1
        return self.waiting[kind].pop()


def pack(sizes: list[int], prompts: list[int], limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences, each a list of ranges (example, start, stop), that hold every token once.

    The first ``prompts[k]`` of the ``sizes[k]`` tokens of example k bear no loss.
    """
    pool = _Pool(prompts)
    for example, size in enumerate(sizes):
        start = 0
        while size - start >= limits.tokens and start + limits.tokens - max(start, prompts[example]) <= limits.loss_tokens:
            yield [(example, start, start + limits.tokens)]
            start += limits.tokens
        if start < size:
            pool.add(example, start, size)
    while pool.count.any():
        held, tokens, loss = [], limits.tokens, limits.loss_tokens
        while tokens and len(held) < limits.segments:
            worth = np.where((pool.count > 0) & (pool.tokens <= tokens) & (pool.loss <= loss),
                             pool.tokens * (tokens / limits.tokens ** 2) + pool.loss * (loss / limits.loss_tokens ** 2), -1)
            kind = int(worth.argmax())
            if worth[kind] >= 0:
                example, start, stop = pool.take(kind)
            else:
                front = np.where(pool.count > 0, np.minimum(tokens, pool.tokens - pool.loss + loss), 0)
                kind = int(front.argmax())
                if not front[kind]:
                    break
                example, start, end = pool.take(kind)
                stop = start + int(front[kind])
                pool.add(example, stop, end)
            held.append((example, start, stop))
            tokens -= stop - start
            loss -= max(0, stop - max(start, prompts[example]))
        used = limits.tokens - tokens
        surplus = used - (1 << used.bit_length() - 1) if tokens else 0
        while surplus:
            example, start, stop = held.pop()
            cut = max(start, stop - surplus)
            surplus -= stop - cut
            pool.add(example, cut, stop)
            if start < cut:
                held.append((example, start, cut))
        yield held


def _packer(ranks: dict[bytes, int], special: dict[str, int], end_id: int, limits: Limits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(ranks, special)
        sequence = TaskContext.get().partitionId() << 32
        keys, texts, prompts = [], [], []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows, ids = [], []
            for held in pack(list(map(len, texts)), prompts, limits):
                offset = 0
                for example, start, stop in held:
                    rows.append((example, start, stop - start, len(texts[example]), sequence, offset))
                    ids.append(texts[example][start:stop].tobytes())
                    offset += stop - start
                sequence += 1
            example, *columns = np.array(rows, np.int64).T
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()).take(pa.array(example)), *map(pa.array, columns), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def ids_of(text: str | None) -> np.ndarray:
            return tokenizer.encode_to_numpy(text or "", allowed_special="all")

        held = 0
        for batch in batches:
            for doc_id, prompt, text in zip(*(batch.column(c) for c in ("doc_id", "prompt", "text"))):
                before = ids_of(prompt.as_py())
                texts.append(np.concatenate([before, ids_of(text.as_py()), [end_id]]).astype("<u4"))
                keys.append(doc_id.as_py())
                prompts.append(len(before))
                held += len(texts[-1])
                if held >= POOL_TOKENS:
                    yield packed()
                    keys, texts, prompts, held = [], [], [], 0
        if texts:
            yield packed()
    return run


def pack_examples(documents: DataFrame, ranks_file: str, end_id: int, special: dict[str, int] | None = None,
                  limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Token ids of every row of ``documents`` (``doc_id``, ``text``) in sequences: one row per piece.

    ``start`` counts the example's ids before the piece, ``length`` the piece's own and
    ``doc_tokens`` all of the example, ``end_id`` included.  The piece lies in ``sequence_id`` from
    ``offset`` on; its ``ids`` are little-endian unsigned 32-bit integers.  The text of the column
    named ``prompt``, if any, comes before ``text`` and bears no loss.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"), "text")
    return rows.mapInArrow(_packer(read_ranks(ranks_file), special or {}, end_id, limits),
                           "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
