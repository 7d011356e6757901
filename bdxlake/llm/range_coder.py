"""Adaptive arithmetic coding of token ids by mixed order-0 to order-2 predictions.

Ids are cut into blocks that each start from a fresh model and carry a
checksum, so any block can be read alone. A step codes one id of every block
at once; numpy does the arithmetic across blocks.

For each block the model keeps, per hashed context of the last id and of the
last two ids, the id that followed it last and how often that held. The
probability of an id mixes three predictions: its share of all ids (order 0)
and the two context predictions, each weighted by how often predictions of
its confidence have come true so far in this block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
#: Probabilities are parts of 2**MASS_BITS; order-0 shares are parts of 2**SHARE_BITS.
MASS_BITS, SHARE_BITS = 21, 18
#: Contexts remembered per block and order; a power of two.
CONTEXTS = 512
#: The coder's range stays above 2**LOW_BITS; 32 bits leave at a time.
LOW_BITS = 30
LOW_MASK, SPARE_BITS = (1 << LOW_BITS) - 1, 32 - LOW_BITS

#: Ids below this are ranked by a table, larger ones by search.
TABLE_IDS = 1 << 22


class ChecksumError(ValueError):
    """A block's ids do not match its checksum."""


def order0_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct ids, shares): whole parts of 2**SHARE_BITS, at least one each."""
    values, counts = np.unique(ids, return_counts=True)
    total = 1 << SHARE_BITS
    if len(values) > total // 2:
        raise ValueError(f"more than {total // 2} distinct ids in one group")
    shares = 1 + (counts * ((total - len(values)) / counts.sum())).astype(np.int64)
    shares[counts.argmax()] += total - shares.sum()
    return values.astype(np.uint32), shares


def _ranks(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The place of every id among `values`, which are sorted and hold them all."""
    if values[-1] >= TABLE_IDS:
        return np.searchsorted(values, ids)
    table = np.zeros(int(values[-1]) + 1, np.int32)
    table[values] = np.arange(len(values))
    return table.take(ids)


#: Change of trust by trust so far, first for predictions that did not come true, then for those that did.
_TRUST = np.array([0, 0, -1, -1, 1, 1, 1, 0], np.int32)


class _Model:
    """Predictions for the next id of every block; ids are ranks among the group's distinct ids.

    Arrays of two rows hold order 1 and order 2. A context's entry is four
    times the id that followed it, plus how far to trust it (0 to 3).
    """

    def __init__(self, blocks: int, shares: np.ndarray):
        self.below = np.concatenate([[0], np.cumsum(shares)])
        self.row = np.arange(2 * blocks).reshape(2, blocks) * CONTEXTS
        self.level = np.arange(2 * blocks).reshape(2, blocks) * 4
        self.entries = np.zeros(2 * blocks * CONTEXTS, np.int32)
        self.rates = np.full(2 * blocks * 4, 2048, np.int32)
        # Only the low bits of a context say where it is remembered, so 32 bits will do.
        self.context = np.zeros((2, blocks), np.int32)
        last = np.arange(len(shares)) * 40503
        self.as_last, self.as_second_last = (c.astype(np.int32) for c in (last, last + last // 3))
        self.before = np.zeros(blocks, np.int32)

    def predict(self) -> None:
        """Look up both contexts' predictions and give each its part of the probability."""
        self.at = self.row + ((self.context ^ (self.context >> 12)) & (CONTEXTS - 1))
        self.entry = self.entries.take(self.at)
        self.said = self.entry >> 2
        self.rate_at = self.level + (self.entry & 3)
        self.rate = self.rates.take(self.rate_at)
        room = 7 << (MASS_BITS - 3)  # an eighth at least stays with order 0
        self.second = np.multiply(self.rate[1], room >> 16, dtype=np.int64)
        self.first = np.multiply(room - self.second, self.rate[0], dtype=np.int64) >> 16
        self.rest = (1 << MASS_BITS) - self.first - self.second

    def interval(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, width) of each block's id `x`."""
        ids = np.stack((x, x + 1))  # an id ends where the next one starts
        one, two = self.said
        start, end = ((self.below.take(ids) * self.rest) >> SHARE_BITS) + self.first * (one < ids) + self.second * (two < ids)
        return start, end - start

    def learn(self, x: np.ndarray) -> None:
        """Adapt to the ids that came."""
        hit = self.said == x
        self.rates[self.rate_at] = self.rate + ((hit * np.int32(65_000) - self.rate) >> 5)
        # A prediction that came true is trusted more, up to 3; one that did not, less, and below 2 the new id replaces it.
        trusted = self.entry + _TRUST.take((self.entry & 3) + hit * np.int32(4))
        self.entries[self.at] = np.where(hit | ((self.entry & 2) > 0), trusted, x * 4 + 1)
        self.context[1] = self.before + x * np.int32(30011)
        self.context[0] = self.as_last.take(x)
        self.before = self.as_second_last.take(x)


def encode(ids: np.ndarray) -> bytes:
    """Code one group of ids: shares, block table and coded blocks."""
    values, shares = order0_shares(ids) if len(ids) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    length = min(BLOCK, len(ids))
    blocks = -(-len(ids) // length) if length else 0
    checks = [zlib.crc32(ids[k * length : (k + 1) * length].astype("<u4")) for k in range(blocks)]
    used, digits = np.zeros(blocks, np.int64), np.zeros((blocks, 0), np.uint32)
    if blocks:
        ranks = _ranks(values, np.pad(ids, (0, blocks * length - len(ids)), mode="edge"))
        digits, used = _encode_blocks(ranks.reshape(blocks, length), shares)
    table = zlib.compress(
        np.diff(values, prepend=np.uint32(0)).astype("<u4").tobytes()
        + shares.astype("<u4").tobytes()
        + used.astype("<u4").tobytes()
        + np.array(checks, "<u4").tobytes()
    )
    body = digits[np.arange(digits.shape[1]) < used[:, None]].astype("<u4").tobytes()
    return struct.pack("<QIIII", len(ids), length, blocks, len(values), len(table)) + table + body


def _encode_blocks(ranks: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blocks, length = ranks.shape
    model = _Model(blocks, shares)
    low, span = np.zeros(blocks, np.int64), np.full(blocks, 1 << (LOW_BITS + 32))
    out = np.zeros((blocks, length * MASS_BITS // 32 + 8), np.int64)
    used = np.zeros(blocks, np.int64)
    for x in np.ascontiguousarray(ranks.T, np.int32):
        model.predict()
        start, width = model.interval(x)
        unit = span >> MASS_BITS
        low += unit * start
        span = unit * width
        full = np.flatnonzero(span < 1 << LOW_BITS)
        if len(full):
            value = low[full]
            out[full, used[full]] = value >> LOW_BITS
            used[full] += 1
            low[full] = (value & LOW_MASK) << 32
            span[full] <<= 32
        model.learn(x)
    every = np.arange(blocks)
    out[every, used] = low >> LOW_BITS
    out[every, used + 1] = (low & LOW_MASK) << SPARE_BITS
    while (over := out >> 32).any():  # carries move into the digits before them
        out &= 0xFFFFFFFF
        out[:, :-1] += over[:, 1:]
    return out.astype(np.uint32), used + 2


def decode(data: bytes) -> np.ndarray:
    """The ids of one coded group; ChecksumError if a block was damaged."""
    head = struct.calcsize("<QIIII")
    n, length, blocks, kinds, size = struct.unpack("<QIIII", data[:head])
    table = np.frombuffer(zlib.decompress(data[head : head + size]), "<u4")
    values = np.cumsum(table[:kinds], dtype=np.uint32)
    shares = table[kinds : 2 * kinds].astype(np.int64)
    used, checks = table[2 * kinds : 2 * kinds + blocks], table[2 * kinds + blocks :]
    if not blocks:
        return np.zeros(0, np.uint32)
    digits = np.zeros((blocks, int(used.max()) + 2), np.int64)
    digits[np.arange(digits.shape[1]) < used[:, None]] = np.frombuffer(data[head + size :], "<u4")
    ids = values[_decode_blocks(digits, length, shares)].reshape(-1)[:n]
    for k, check in enumerate(checks):
        if zlib.crc32(ids[k * length : (k + 1) * length].astype("<u4")) != check:
            raise ChecksumError(f"block {k} does not match its checksum")
    return ids


def _decode_blocks(digits: np.ndarray, length: int, shares: np.ndarray) -> np.ndarray:
    blocks = len(digits)
    model = _Model(blocks, shares)
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    code = (digits[:, 0] << LOW_BITS) | (digits[:, 1] >> SPARE_BITS)
    span = np.full(blocks, 1 << (LOW_BITS + 32))
    next_digit = np.ones(blocks, np.int64)
    last_digit = digits.shape[1] - 2
    ranks = np.empty((length, blocks), np.int32)
    for t in range(length):
        model.predict()
        unit = span >> MASS_BITS
        v = code // unit
        start, width = model.interval(model.said)
        after = v >= start + width
        one, two = (v >= start) & ~after
        rest = v - model.first * after[0] - model.second * after[1]
        share = (((rest + 1) << SHARE_BITS) - 1) // model.rest
        # Damaged data may lead anywhere; clipping keeps it inside the table until the checksum tells.
        x = owner.take(share, mode="clip")
        np.copyto(x, model.said[1], where=two)
        np.copyto(x, model.said[0], where=one)
        start, width = model.interval(x)
        code -= unit * start
        span = unit * width
        full = np.flatnonzero(span < 1 << LOW_BITS)
        if len(full):
            at = np.minimum(next_digit[full], last_digit)
            taken = ((digits[full, at] & ((1 << SPARE_BITS) - 1)) << LOW_BITS) | (digits[full, at + 1] >> SPARE_BITS)
            code[full] = (code[full] << 32) | taken
            next_digit[full] += 1
            span[full] <<= 32
        model.learn(x)
        ranks[t] = x
    return ranks.T
