"""Lossless compression of token ids by mixed context predictions and an entropy coder.

Ids are cut into blocks.  Order 2 (the two ids before) and order 1 (the last
id) each propose one next id, with a confidence that follows how often that
proposal has come true in the block; how much of the distribution a confidence
claims is learned in the block too.  What both leave goes to order 0, which
gives every id its frequency in the whole sequence.

For each id a block first says which order was right, and then, where only
order 0 could name it, the id.  An asymmetric numeral system writes both, which
spends the number of bits that matches a share.

Every block starts from empty order-1 and order-2 models and the same first
claims, and carries a checksum, so with the frequency table any block is decoded on its own.  That
also lets NumPy advance many blocks side by side, one id of each at a step.

Ids must lie in 0 to 65535.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 8192
_SLOT_BITS = 10
_SLOTS = 1 << _SLOT_BITS  # remembered contexts per order and block
_ONE = 1 << 16  # shares of the distribution add up to this
# Share that an order first claims for its proposal after 0 to 7 recent successes.
_CLAIM_1 = (np.array([0.02, 0.12, 0.25, 0.38, 0.5, 0.6, 0.7, 0.85]) * _ONE).astype(np.int64)
_CLAIM_2 = (np.array([0.05, 0.4, 0.6, 0.72, 0.8, 0.86, 0.9, 0.95]) * _ONE).astype(np.int64)
# By recent successes after a failure, then after a success: what the claim moves towards, and how
# the count changes.  An order's part of what the other leaves must not round to nothing:
# (_ONE - most) * least >= _ONE.
_GOALS = np.repeat([256, 65000], 8)
_CHANGES = np.array([0, -1, -1, -2, -2, -3, -3, -4, 1, 1, 1, 1, 1, 1, 1, 0], np.int32)
_LOWEST = 1 << 32  # a coder's state stays from here to below 2 ** 48, so that float64 divides it exactly
_TOGETHER = 1024  # blocks side by side; more would only take more memory


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Shares of all ids, at least one part for each that occurs, adding up to 65536."""
    counts = np.bincount(ids, minlength=_ONE).astype(np.int64)
    present = counts > 0
    if not present.any():
        return counts
    spare = _ONE - int(present.sum())
    shares = counts * spare // int(counts.sum()) + present
    shares[shares.argmax()] += _ONE - int(shares.sum())
    return shares


class _Model:
    """What orders 2 and 1 propose next in each block (lane), order 2 in the first half of every array.

    ``named`` has the two proposals of each lane and room for the id that order 0 names;
    ``bounds`` are the limits of the three parts of the distribution.
    """

    def __init__(self, lanes: int):
        self.lanes = lanes
        self.table = np.zeros(2 * lanes * _SLOTS, np.int32)  # proposed ids, recent successes in the lowest three bits
        self.claims = np.concatenate([np.tile(_CLAIM_2, lanes), np.tile(_CLAIM_1, lanes)])
        self.first_slots = np.arange(2 * lanes) * _SLOTS
        self.first_claims = np.arange(2 * lanes) * 8
        self.keys, self.before = np.zeros(2 * lanes, np.int64), np.zeros(lanes, np.int64)
        self.named = np.zeros(3 * lanes, np.int32)
        self.proposed = self.named[:2 * lanes]
        self.bounds = np.repeat([0, 0, 0, _ONE], lanes)
        self.two, self.both = self.bounds[lanes:2 * lanes], self.bounds[2 * lanes:3 * lanes]

    def propose(self) -> None:
        n = self.lanes
        self.slots = self.keys >> 6
        self.slots &= _SLOTS - 1
        self.slots += self.first_slots
        self.found = self.table[self.slots]
        self.record = (self.found & 7).astype(np.int64)
        np.right_shift(self.found, 3, out=self.proposed)
        self.level = self.first_claims + self.record
        self.claim = self.claims[self.level]
        self.two[:] = self.claim[:n]
        part = _ONE - self.two
        part *= self.claim[n:]
        part >>= 16
        part *= self.proposed[:n] != self.proposed[n:]
        np.add(self.two, part, out=self.both)

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Whether each proposal was right.

        A success counts one up, a failure halves the count; at 0 the new id takes over.
        The claim of that count moves towards what happened, for order 1 only where order 2 failed.
        """
        n = self.lanes
        hit = self.proposed.reshape(2, n) == ids
        state = hit.ravel().astype(np.int64)
        state <<= 3
        state += self.record
        moves = _GOALS[state]
        moves -= self.claim
        moves >>= 5
        moves[n:] *= ~hit[0]
        moves += self.claim
        self.claims[self.level] = moves
        self.found += _CHANGES[state]
        fresh = (self.found.reshape(2, n) ^ (ids << 3)).ravel()  # arithmetic, as choosing by a mask takes longer
        fresh &= -(state == 0).astype(np.int32)
        self.found ^= fresh
        self.table[self.slots] = self.found
        np.multiply(ids, 40503, out=self.keys[n:])
        np.add(self.keys[n:], self.before, out=self.keys[:n])
        np.multiply(ids, 60493, out=self.before)
        return hit


class _Writer:
    """A stream for each lane, written from its last part of the distribution to its first."""

    def __init__(self, lanes: int, parts: int):
        self.room = parts + 4  # a part takes 16 bits at most
        self.out, self.place = np.zeros(lanes * self.room, np.uint16), np.arange(1, lanes + 1) * self.room
        self.state = np.full(lanes, float(_LOWEST))

    def put(self, start: np.ndarray, width: np.ndarray) -> None:
        full = self.state >= width * _LOWEST
        high = np.floor(self.state / _ONE)
        self.out[self.place - 1] = self.state - high * _ONE  # stays only where the place moves on
        self.place -= full
        high -= self.state
        high *= full
        self.state += high
        times = np.floor(self.state / width)
        times *= _ONE - width
        self.state += times
        self.state += start

    def streams(self) -> list[bytes]:
        for shift in (0, 16, 32):
            self.place -= 1
            self.out[self.place] = self.state.astype(np.int64) >> shift & _ONE - 1
        return [self.out[place:(k + 1) * self.room].astype("<u2").tobytes() for k, place in enumerate(self.place)]


class _Reader:
    """Reads streams side by side: ``spot`` lies in the part of the distribution that comes next in each."""

    def __init__(self, streams: list[bytes]):
        length = max(map(len, streams)) // 2 + 3
        words = np.zeros((len(streams), length), np.uint16)
        for row, stream in zip(words, streams):
            row[:len(stream) // 2] = np.frombuffer(stream, "<u2")
        first = words[:, :3].astype(np.int64)
        self.state = first[:, 0] << 32 | first[:, 1] << 16 | first[:, 2]
        self.words, self.place = words.ravel(), np.arange(len(streams)) * length + 3
        self.spot = self.state & _ONE - 1

    def skip(self, into: np.ndarray, width: np.ndarray) -> None:
        """Go past a part that is ``width`` wide and has ``spot`` at ``into``."""
        self.state >>= 16
        self.state *= width
        self.state += into
        low = (self.state < _LOWEST).astype(np.int64)
        self.state <<= low << 4
        self.state += self.words.take(self.place, mode="clip") * low
        self.place += low
        self.spot = self.state & _ONE - 1


def _encode(blocks: list[np.ndarray], shares: np.ndarray) -> list[bytes]:
    lanes, sizes = len(blocks), np.array([len(b) for b in blocks])
    steps = sizes.max()
    rows = np.zeros((lanes, steps), np.uint16)
    for row, block in zip(rows, blocks):
        row[:len(block)] = block
    model, ids = _Model(lanes), rows.T.astype(np.int32, order="C")
    bounds, hits = np.zeros((steps, 2, lanes), np.uint16), np.zeros((steps, 2, lanes), bool)
    for step, now in enumerate(ids):
        model.propose()
        bounds[step] = model.bounds[lanes:3 * lanes].reshape(2, lanes)
        hits[step] = model.learn(now)

    # Where an order named the id, and after a block's end, the whole distribution follows, which takes no space.
    starts, widths = np.append(np.cumsum(shares) - shares, 0.0), np.append(shares, float(_ONE))
    out = _Writer(lanes, 2 * steps)
    for step in range(steps - 1, -1, -1):
        (two, both), (by_two, by_one) = bounds[step].astype(np.float64), hits[step]
        over = step >= sizes
        rest = np.where(by_two | by_one | over, _ONE, ids[step])
        out.put(starts[rest], widths[rest])
        start = np.where(by_two | over, 0, np.where(by_one, two, both))
        out.put(start, np.where(over, _ONE, np.where(by_two, two, np.where(by_one, both, _ONE))) - start)
    return out.streams()


def _decode(coded: list[bytes], steps: int, shares: np.ndarray) -> np.ndarray:
    """The ids of each block in a row; those after a block's end mean nothing."""
    lanes, spots = len(coded), np.arange(_ONE)
    ids_at = np.repeat(np.arange(_ONE, dtype=np.int32), shares)
    # The second half is the whole distribution, for blocks where an order named the id.
    into = np.append(spots - (np.cumsum(shares) - shares)[ids_at], spots)
    widths = np.append(shares[ids_at], np.full(_ONE, _ONE))
    source, model, lane = _Reader(coded), _Model(lanes), np.arange(lanes)
    ids = np.zeros((steps, lanes), np.uint16)
    for row in ids:
        model.propose()
        named = (source.spot < model.both).astype(np.int64)
        part = 2 - named
        part -= source.spot < model.two
        part *= lanes
        part += lane
        low = model.bounds[part]
        source.skip(source.spot - low, model.bounds[part + lanes] - low)
        ids_at.take(source.spot, out=model.named[2 * lanes:], mode="clip")
        named <<= 16
        named += source.spot
        source.skip(into[named], widths[named])
        now = row[:] = model.named[part]
        model.learn(now)
    return np.ascontiguousarray(ids.T)


def pack(ids: np.ndarray, shares: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Blocks of ``ids`` in order: number of ids, checksum of the ids, compressed bytes.

    ``shares`` are the :func:`frequencies` of a sequence that holds all of these ids.
    """
    blocks = [ids[k:k + BLOCK].astype("<u2") for k in range(0, len(ids), BLOCK)]
    coded = [c for k in range(0, len(blocks), _TOGETHER) for c in _encode(blocks[k:k + _TOGETHER], shares)]
    return [(len(b), zlib.crc32(b.tobytes()), c) for b, c in zip(blocks, coded)]


def unpack(blocks: list[tuple[int, int, bytes]], shares: np.ndarray) -> np.ndarray:
    """The ids of the blocks, joined; ``ValueError`` if a block's checksum doesn't hold."""
    found = [np.zeros(0, np.uint16)]
    for k in range(0, len(blocks), _TOGETHER):
        some = blocks[k:k + _TOGETHER]
        rows = _decode([coded for _, _, coded in some], max(n for n, _, _ in some), shares)
        for at, (row, (n, checksum, _)) in enumerate(zip(rows, some), k):
            found.append(row[:n].astype("<u2"))
            if zlib.crc32(found[-1].tobytes()) != checksum:
                raise ValueError(f"block {at} is damaged")
    return np.concatenate(found)
