"""Adaptive range coding of token ids, many blocks side by side.

Ids are cut into blocks.  Every block starts with a fresh model and can be
decoded alone; numpy codes one id of every block at a time.

The model mixes three predictions for the next id.  Order 2 and order 1 each
name the id that last followed the same two ids or the same one.  Order 0
spreads what these leave over classes of ids, by how often each class occurred.
How much order 2 and order 1 get is learned apart for each recent history: which
of the last two names that the same context gave were right.

All shares are fractions with a power of two below, so encoding needs no division.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
SLOTS = 512
TOP = 32  # an interval is 2^32 to 2^48 wide, and a digit has 16 bits
CELLS = 10  # order 0 deals 2^10 cells to the classes
REFRESH = 128
MAX_ID = 1 << 18
# Order 2 and order 1 each get between 1/64 and 7/8 of what is left, as 16-bit fractions.
LEAST, MOST, RATE = 1 << 10, 7 << 13, 4


def id_classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each id, and each class's first id and number of free bits.

    Frequent ids are small in BPE vocabularies, so classes are quarters of
    powers of two: small where ids are small.
    """
    first, bits = [*range(4)], [0] * 4
    for octave in range(2, MAX_ID.bit_length() - 1):
        for quarter in range(4):
            first.append((4 + quarter) << octave - 2)
            bits.append(octave - 2)
    return (np.searchsorted(first, np.arange(MAX_ID), "right") - 1).astype(np.uint8), np.array(first), np.array(bits)


CLASS, FIRST, BITS = id_classes()


class Model:
    """Predictions for one group of blocks; block b is lane b of every array."""

    def __init__(self, lanes: int):
        self.tables = [np.zeros(lanes * SLOTS, np.int32) for _ in range(2)]
        self.rows = np.arange(lanes) * SLOTS
        self.slots = [self.rows, self.rows]
        self.contexts = np.arange(lanes) * 16
        self.shares = [np.full(lanes * 16, LEAST) for _ in range(2)]
        self.classes = np.arange(lanes) * len(FIRST)
        self.seen = np.ones(lanes * len(FIRST), np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self, width: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids that orders 2 and 1 name, and the parts of the interval that go to them and to order 0."""
        if self.step % REFRESH == 0 or self.step < REFRESH and self.step & self.step - 1 == 0:
            self.deal_cells()
        self.step += 1
        self.entries = [table[slot] for table, slot in zip(self.tables, self.slots)]
        two, one = self.entries
        self.context = self.contexts + ((two & 3) << 2 | one & 3)
        self.share = [share[self.context] for share in self.shares]
        second = (width >> 16) * self.share[0]
        rest = width - second
        first = (rest >> 16) * self.share[1]
        return two >> 2, one >> 2, second, first, rest - first

    def deal_cells(self) -> None:
        """Give every class one cell and the others by how often it was seen."""
        until = np.cumsum(self.seen.reshape(-1, len(FIRST)), axis=1)
        spare = (1 << CELLS) - len(FIRST)
        until = (until * spare / until[:, -1:]).astype(np.int64) + np.arange(1, len(FIRST) + 1)
        self.cells = np.diff(until, axis=1, prepend=0).ravel()
        self.start = until.ravel() - self.cells

    def owners(self) -> np.ndarray:
        """The class of every cell, lane after lane."""
        lanes = len(self.rows)
        return np.repeat(np.tile(np.arange(len(FIRST), dtype=np.uint8), lanes), self.cells)

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray, place: np.ndarray) -> None:
        """by_two: order 2 named the id; by_one: only order 1 did; place: the id's class in its lane, if neither did."""
        second, first = self.share
        self.shares[0][self.context] = second + (by_two * (MOST - LEAST) + LEAST - second >> RATE)
        self.shares[1][self.context] = first + (by_one * (MOST - LEAST) + LEAST - first >> RATE) * ~by_two
        self.seen[place] += ~(by_two | by_one)
        fresh = ids.astype(np.int32) << 2
        for table, slot, entry in zip(self.tables, self.slots, self.entries):
            table[slot] = fresh | entry << 1 & 2 | (entry ^ fresh < 4)
        both = self.before * 40503 + ids * 30011 >> 3
        self.slots = [self.rows + (both & SLOTS - 1), self.rows + (ids & SLOTS - 1)]
        self.before = ids


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the columns of ``ids`` (BLOCK rows); gives 16-bit digits block after block, and each block's digit count."""
    lanes, room = ids.shape[1], 3 * len(ids) + 1
    model = Model(lanes)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, (1 << TOP + 16) - 1)
    digits, begin = np.zeros(lanes * room, np.int32), np.arange(lanes) * room
    end = begin.copy()
    for now in ids:
        two, one, second, first, rest = model.predict(width)
        by_two = now == two
        by_one = (now == one) & ~by_two
        classes = CLASS[now]
        place = model.classes + classes
        cell = rest >> CELLS
        size = cell * model.cells[place] >> BITS[classes]
        start = second + first + cell * model.start[place] + size * (now - FIRST[classes])
        low += np.where(by_two, 0, np.where(by_one, second, start))
        width = np.where(by_two, second, np.where(by_one, first, size))
        model.learn(now, by_two, by_one, place)
        short = np.flatnonzero(width < 1 << TOP)
        while len(short):
            left = low[short]
            digits[end[short]] = left >> TOP
            end[short] += 1
            low[short] = (left & (1 << TOP) - 1) << 16
            width[short] <<= 16
            short = short[width[short] < 1 << TOP]
    # The interval holds a number that ends in 32 zeros, which needn't be written.
    digits[end] = low + (1 << TOP) - 1 >> TOP
    digits = digits.reshape(lanes, room)
    while (carry := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    count = end - begin + 1
    return digits[np.arange(room) < count[:, None]].astype("<u2"), count


def decode_blocks(digits: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ids that ``encode_blocks`` coded, one column per block."""
    lanes = len(count)
    model, row = Model(lanes), np.arange(lanes) << CELLS
    digits = np.append(digits, 0).astype(np.int64)
    ends = np.cumsum(count)
    place = ends - count
    value, width = np.zeros(lanes, np.int64), np.full(lanes, (1 << TOP + 16) - 1)
    ids = np.zeros((BLOCK, lanes), np.int64)

    def read(short):
        at, end = place[short], ends[short]
        value[short] = (value[short] << 16) + digits[np.minimum(at, end)] * (at < end)
        place[short] += 1

    for _ in range(TOP // 16 + 1):
        read(np.arange(lanes))
    cells = None
    for now in ids:
        two, one, second, first, rest = model.predict(width)
        if cells is not model.cells:
            cells, owners = model.cells, model.owners()
        by_two = value < second
        inner = value - second
        by_one = (inner < first) & ~by_two
        # Quotients of numbers below 2^48 are exact enough in floating point to be cut to whole numbers.
        left, cell = np.maximum(inner - first, 0), rest >> CELLS
        classes = owners[row + np.minimum((left / cell).astype(np.int64), (1 << CELLS) - 1)]
        spot, bits = model.classes + classes, BITS[classes]
        left -= cell * model.start[spot]
        size = cell * cells[spot] >> bits
        extra = np.minimum((left / size).astype(np.int64), (1 << bits) - 1)
        now[:] = np.where(by_two, two, np.where(by_one, one, FIRST[classes] + extra))
        value = np.where(by_two, value, np.where(by_one, inner, left - size * extra))
        width = np.where(by_two, second, np.where(by_one, first, size))
        model.learn(now, by_two, by_one, spot)
        short = np.flatnonzero(width < 1 << TOP)
        while len(short):
            read(short)
            width[short] <<= 16
            short = short[width[short] < 1 << TOP]
    return ids


def checksums(columns: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(column.tobytes()) for column in columns.T.astype("<u4")], "<u4")
