"""A bitwise model of whole texts, by logistic mixing of context predictors.

A text is a row of symbols: a frequent word is one symbol, any other word is spelled by its
letters, frequent groups of letters and a word's end.  Each symbol has a short code of bits,
shorter the more frequent it is, and every bit of every code is predicted from the one, two and
three symbols before it.  Each context is hashed to a slot that counts the zeros and ones seen
there.  One more prediction is the symbol that followed the last place in the same text with the
same symbols before it, so repeated phrases become likely.  The predictions are combined in the
logistic domain with weights that a gate selects, and a last table refines the probability.
Predictions are kept as one of 16 levels, so that bits with the same predictions are counted
together, and the weights are fitted to these counts of all bits.  All arrays have a fixed size,
however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np

CONTEXTS = 3
SLOT_BITS = 22
END = b"\n"
WORD_END, TEXT_END, FIRST_WORD = END[0], 256, 257
# Bytes that lower-case UTF-8 words never hold stand for groups of letters.
GROUPS = [bytes([b]) for b in (*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\v\f\r ", 0xC0, 0xC1, *range(0xF5, 0x100))]
# Symbols worked on at a time; a longer text goes in pieces, each seeing as many symbols before it.
SLICE = 1 << 12
WINDOW = 1 << 17
# Symbols that must agree before a repeated place is used.
MATCH = 3
LEVELS = 16
# A repeat's three lengths for either bit, or none; and whether a word is being spelled.
CELLS = LEVELS**CONTEXTS * 7 * 2
CURVE = 9.5
# Weights before anything is learned.
START = 0.4
PAD = np.full(MATCH, TEXT_END)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 32-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(29))) * MIX >> np.uint64(32)).astype(np.uint32)


def _joints(uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Huffman's tree: each symbol's and joint's joint above it, and the side it hangs on."""
    n = len(uses)
    order = np.argsort(uses, kind="stable").tolist()
    leaves, sums = uses[order].tolist() + [float("inf")], []
    above, side = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.uint8)
    leaf = joint = 0
    for new in range(n - 1):
        total = 0
        for bit in (0, 1):
            if joint == len(sums) or leaves[leaf] <= sums[joint]:
                total, at, leaf = total + leaves[leaf], order[leaf], leaf + 1
            else:
                total, at, joint = total + sums[joint], n + joint, joint + 1
            above[at], side[at] = n + new, bit
        sums.append(total)
    return above, side


@dataclass
class Codebook:
    """Numbers of words, groups of letters, and each symbol's code: its length, its bits from the
    52nd down, and where its steps begin.  A step is a joint's hash with the bit as the lowest."""

    numbers: dict[bytes, int]
    groups: list[tuple[bytes, bytes]]
    lengths: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    steps: np.ndarray

    def symbols(self, texts: list[bytes]) -> list[np.ndarray]:
        """Symbols of lower-case texts whose words are joined by single spaces, each text's end included."""
        words: list[bytes] = []
        for text in texts:
            if text:
                words += text.split(b" ")
            words.append(END)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        other = found < 0
        spelled = END.join([*(words[i] for i in np.flatnonzero(other)), b""])
        for pair, group in self.groups:
            spelled = spelled.replace(pair, group)
        letters = np.frombuffer(spelled, np.uint8)
        sizes = np.ones(len(words), np.int64)
        sizes[other] = np.diff(np.flatnonzero(letters == WORD_END), prepend=-1)
        out = np.repeat(found, sizes)
        out[out < 0] = letters
        return np.split(out, np.cumsum(sizes)[found == TEXT_END])[:-1]


def make_codebook(words: dict[bytes, int], others: int = 0, texts: int = 0) -> Codebook:
    """Codes from the uses of frequent words, of all other words together and of texts' ends."""
    # Other words are taken to be spelled like the frequent ones, each word counted once.
    groups: list[tuple[bytes, bytes]] = []
    spelled = END.join([*words, b""])
    for group in GROUPS if words else ():
        letters = np.frombuffer(spelled, np.uint8).astype(np.int64)
        pairs = np.bincount(letters[:-1] << 8 | letters[1:], minlength=1 << 16).reshape(256, 256)
        pairs[WORD_END], pairs[:, WORD_END] = 0, 0
        if pairs.max() > 1:
            groups.append((bytes(divmod(int(pairs.argmax()), 256)), group))
            spelled = spelled.replace(*groups[-1])
    letters = np.bincount(np.frombuffer(spelled, np.uint8), minlength=256) * (others / max(len(words), 1))
    uses = np.concatenate([letters, [texts], np.fromiter(words.values(), float, len(words))])
    above, side = _joints(np.maximum(uses, max(uses.sum() / (1 << 30), 1)))
    # From the symbols up to the root, one level of all codes at a time.
    at, root, levels = np.arange(len(uses)), len(above) - 1, []
    lengths, codes = np.zeros(len(uses), np.int64), np.zeros(len(uses), np.int64)
    while (below := np.flatnonzero(at != root)).size:
        bits, at_joint = side[at[below]], above[at[below]]
        levels.append((below, at_joint, bits))
        codes[below] |= bits.astype(np.int64) << lengths[below]
        lengths[below] += 1
        at[below] = at_joint
    first = np.cumsum(lengths) - lengths
    steps = np.zeros(lengths.sum(), np.uint32)
    for up, (symbols, joints, bits) in enumerate(levels, 1):
        steps[first[symbols] + lengths[symbols] - up] = _mixed(joints.astype(np.uint64)) & np.uint32(0xFFFFFFFE) | bits
    numbers = {w: i for i, w in enumerate(words, FIRST_WORD)} | {END: TEXT_END}
    return Codebook(numbers, groups, lengths, codes << (52 - lengths), first, steps)


def _slices(texts: list[np.ndarray]) -> Iterator[list[tuple[int, np.ndarray, int]]]:
    """Lists of (text's number, symbols, how many of them only serve as context)."""
    some, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), WINDOW):
            seen = min(at, WINDOW)
            piece = text[at - seen:at + WINDOW]
            if some and size + len(piece) > SLICE:
                yield some
                some, size = [], 0
            some.append((i, piece, seen))
            size += len(piece) + len(PAD)
    if some:
        yield some


def _repeats(last: np.ndarray, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol expected at each place because it followed the same symbols earlier in the text,
    and how long the places have agreed (0 without such a place, up to 3)."""
    places = np.arange(len(data), dtype=np.uint64)
    hashed = (last + start.astype(np.uint64)) * MIX
    keys = np.sort((hashed >> np.uint64(24) << np.uint64(24)) | places)
    place = (keys & np.uint64((1 << 24) - 1)).astype(np.int64)
    before = np.full(len(data), -1)
    same = keys[1:] >> np.uint64(24) == keys[:-1] >> np.uint64(24)
    before[place[1:][same]] = place[:-1][same]
    before[before < start + len(PAD) + MATCH] = -1
    goes_on = np.zeros(len(data), bool)
    goes_on[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0)
    at = np.arange(len(data))
    run = at - np.maximum.accumulate(np.where(goes_on, 0, at))
    return data[before], np.where(before >= 0, 1 + (run >= 3) + (run >= 12), 0)


def _contexts(book: Codebook, pieces: list[tuple[int, np.ndarray, int]]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """For each bit of the pieces' codes: the slots by context, the bit, and the cell's part that
    tells of the repeat and of spelling; and each piece's number of bits."""
    data = np.concatenate([part for _, p, _ in pieces for part in (PAD, p)])
    lengths = np.array([len(p) + len(PAD) for _, p, _ in pieces])
    start = np.repeat(np.cumsum(lengths) - lengths, lengths)
    seen = np.repeat([s + len(PAD) for _, _, s in pieces], lengths)
    wide = data.astype(np.uint64) + np.uint64(1)
    hashed = [np.zeros(len(data), np.uint64)]
    for k in range(1, CONTEXTS + 1):
        longer = np.zeros(len(data), np.uint64)
        longer[k:] = (hashed[-1][k:] + wide[:-k]) * MIX
        hashed.append(longer ^ (longer >> np.uint64(32)))
    expected, agreed = _repeats(hashed[MATCH], data, start)
    spelling = np.zeros(len(data), np.uint32)
    spelling[1:] = (data[:-1] < TEXT_END) & (data[:-1] != WORD_END)

    real = np.flatnonzero(np.arange(len(data)) - start >= seen)
    data, expected, agreed, spelling = data[real], expected[real], agreed[real], spelling[real]
    bits_of = book.lengths[data]
    first = np.cumsum(bits_of) - bits_of
    at = np.arange(bits_of.sum())
    steps = book.steps.take(at + np.repeat(book.first[data] - first, bits_of))
    bits = (steps & np.uint32(1)).astype(np.uint8)
    # Spelled letters have a half of the slots for themselves.
    steps >>= np.uint32(1)
    slots = []
    for k in range(1, CONTEXTS + 1):
        context = _mixed(hashed[k][real] + np.uint64(k)) >> np.uint32(1)
        slot = (steps + np.repeat(context, bits_of)) & np.uint32(0x7FFFFFFF) | np.repeat(spelling << np.uint32(31), bits_of)
        slots.append((slot >> np.uint32(32 - SLOT_BITS)).astype(np.int64))
    # The expected symbol's code agrees up to its first other bit, and says nothing after that.
    other = 52 - np.frexp((book.codes[data] ^ book.codes[expected]).astype(float))[1]
    left = np.repeat(np.where(agreed > 0, other, -1) + first, bits_of) - at
    repeated = (left >= 0) * (np.repeat((2 * agreed - 1).astype(np.uint8), bits_of) + (bits ^ (left == 0)))
    cell = (repeated * np.uint8(2) + np.repeat(spelling.astype(np.uint8), bits_of)).astype(np.int32)
    sizes = np.array([len(p) - s for _, p, s in pieces])
    return slots, bits, cell, np.add.reduceat(bits_of, np.cumsum(sizes) - sizes)


def stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Levels of predictions in the logistic domain, finer near even odds.

    A slot seen once or never has level 0 and says nothing, so that a text is not predicted from itself.
    """
    odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
    level = np.rint(odds * np.float32(CURVE) / (np.abs(odds) + np.float32(2)))
    return ((np.clip(level, -7, 7) + np.float32(8)) * (zeros + ones > 1)).astype(np.int8)


@dataclass
class TextModel:
    """Levels of predictions by slot, log10-probabilities by cell and bit, and the codes."""

    table: np.ndarray
    cells: np.ndarray
    book: Codebook

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        out = np.zeros(len(texts))
        for pieces in _slices(self.book.symbols(texts)):
            slots, bits, cell, sizes = _contexts(self.book, pieces)
            for table, slot in zip(self.table, slots):
                cell = cell * np.int32(LEVELS) + table.take(slot)
            total = self.cells.take(cell * np.int32(2) + bits)
            np.add.at(out, [i for i, _, _ in pieces], np.add.reduceat(total, np.cumsum(sizes) - sizes))
        return out


class Learner:
    """Learns from texts as they come: each slice is predicted by the counts of those before it,
    and then counted.

    ``summary`` holds the zeros and ones by cell, that is by what was predicted, and can be added
    up over learners.
    """

    def __init__(self, book: Codebook | None = None) -> None:
        self.book = book or make_codebook({})
        self.counts = np.zeros((CONTEXTS, 2 << SLOT_BITS), "<u4")
        self.seen = np.zeros(2 * CELLS)

    def learn(self, texts: list[bytes]) -> None:
        for pieces in _slices(self.book.symbols(texts)):
            slots, bits, cell, _ = _contexts(self.book, pieces)
            one = np.left_shift(np.uint64(1), np.uint64(32) * bits)
            for counts, slot in zip(self.counts, slots):
                pairs = counts.view(np.uint64)
                before = pairs.take(slot)
                zeros, ones = before.astype(np.uint32), (before >> np.uint64(32)).astype(np.uint32)
                cell = cell * np.int32(LEVELS) + stretch(zeros.astype(np.float32), ones.astype(np.float32))
                np.add.at(pairs, slot, one)
            np.add.at(self.seen, cell * np.int32(2) + bits, 1.0)

    def summary(self) -> np.ndarray:
        return self.seen


def mixed_model(table: np.ndarray, summary: np.ndarray | None, book: Codebook | None = None) -> TextModel:
    """The model of a table of levels and the learners' summed summary.

    Each gate, which tells the repeat's length, whether a word is being spelled and which
    contexts are known, has its own weights, found by Newton steps.
    """
    zeros, ones = (np.zeros(2 * CELLS) if summary is None else summary).reshape(-1, 2).T
    repeated, spelling, *levels = np.unravel_index(np.arange(CELLS), (7, 2) + (LEVELS,) * CONTEXTS)
    curve = (np.array(levels) - 8) / CURVE
    inputs = np.where(np.array(levels) > 0, 2 * curve / (1 - np.abs(curve)), 0)
    inputs = np.vstack([inputs, np.where(repeated > 0, 4 * ((repeated + 1) % 2) - 2, 0)])
    gate = (repeated + 1) // 2 * 2 + spelling
    for level in levels:
        gate = gate * 2 + (level > 0)
    mixed = np.zeros(CELLS)
    for g in range(gate.max() + 1):
        at = np.flatnonzero(gate == g)
        x, total, weights = inputs[:, at], zeros[at] + ones[at], np.full(len(inputs), START)
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(weights @ x, -12, 12)))
            slope = x @ (ones[at] - total * p) - 10 * (weights - START)
            weights = weights + np.linalg.solve((x * (total * p * (1 - p))) @ x.T + 10 * np.eye(len(x)), slope)
        mixed[at] = 1 / (1 + np.exp(-np.clip(weights @ x, -12, 12)))
    one = (ones + 20 * mixed) / (zeros + ones + 20)
    return TextModel(table, np.log10(np.column_stack([1 - one, one])).ravel(), book or make_codebook({}))
