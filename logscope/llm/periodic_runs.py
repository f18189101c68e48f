"""Stretches of a text in which the same words come again and again.

A square is a sequence of words directly followed by itself.  Words are appended one after
another, and every completed block of 1, 2, 4, 8... words catches squares: while the next two
block lengths of words arrive, each word's suffix is compared with the block.  Equal suffixes
a distance of ``q`` words apart that cover ``q`` words make a square, which is extended in both
directions and merges into the run that it belongs to.

Each word meets one block of every size, so the work grows with the words times the logarithm
of the text's length, however periodic the text is.  Comparisons are made for many words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words searched together; a longer text is searched alone.
WORDS = 1 << 19

Run = tuple[int, int, int]  # start, length, period


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays of one length share."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 4
    return len(a)


def _repeats_within(unit: np.ndarray) -> bool:
    """Whether the items are a shorter sequence written several times."""
    n = len(unit)
    return any(n % p == 0 and np.array_equal(unit[p:], unit[:-p])
               for d in range(1, int(n ** 0.5) + 1) if n % d == 0 for p in (d, n // d) if p < n)


def find_runs(words: np.ndarray, longest: int, live: list[int] | None = None) -> list[Run]:
    """All runs of three or more periods in numbered words, by start and period.

    ``longest`` bounds the length of a run.  ``live[k]``, if given, is the number of leading
    words that can hold runs with periods of ``2**k`` words or more.
    """
    runs: set[Run] = set()
    n = len(words)
    # For each word, where the farthest-reaching run found so far ends, and its period.
    reach, period = np.zeros(n, np.int64), np.ones(n, np.int64)
    suffix, size = words.astype(np.uint64), 1  # a number for the `size` words from each place on
    level = 0
    while 3 * size <= min(longest, n):
        if live is not None and level < len(live):
            suffix = suffix[:max(live[level] - size + 1, 0)]
        blocks = len(suffix) // size
        if blocks < 2:
            break
        # The words after a block are those of the next one, at distances of size to 2 * size - 1.
        grid = suffix[:blocks * size].reshape(blocks, size)
        at = np.flatnonzero((grid[1:] == grid[:-1, :1]).ravel()) + size
        rest = np.arange(blocks * size, len(suffix))
        if len(rest):
            at = np.concatenate([at, rest[suffix[rest] == suffix[(blocks - 1) * size]]])
        start = (at // size - 1) * size
        q = at - start
        # The block covers a period's first words; its last words must come again as well.
        fits = at + q - size < len(suffix)
        at, start, q = at[fits], start[fits], q[fits]
        square = suffix[at - size] == suffix[at + q - size]
        known = (reach[start] >= start + 2 * q) & (q % period[start] == 0)
        for m, p in zip(start[square & ~known].tolist(), q[square & ~known].tolist()):
            if reach[m] >= m + 2 * p and p % period[m] == 0:
                continue
            first = m - _agreement(words[:m][::-1], words[p:m + p][::-1])
            last = m + p + _agreement(words[m:n - p], words[m + p:])
            if last - first < 2 * p or _repeats_within(words[m:m + p]):
                continue
            farther = reach[first:last] < last
            reach[first:last][farther], period[first:last][farther] = last, p
            if last - first >= 3 * p:
                runs.add((first, last - first, p))
        tail = suffix[size:]
        suffix = suffix[:len(tail)] * np.uint64(0x9E3779B97F4A7C15) + tail
        suffix ^= suffix >> np.uint64(29)
        size, level = 2 * size, level + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _search(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of several texts, searched as one sequence with a unique word after each text."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    numbers: dict[bytes, int] = {}
    parts, starts, end = [], [], 0
    for i in order:
        starts.append(end)
        numbers.update({w: k for k, w in enumerate(set(texts[i]).difference(numbers), len(numbers))})
        parts += [np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i])), np.array([-1 - i])]
        end += len(texts[i]) + 1
    lengths = np.array([len(texts[i]) for i in order])
    ends = np.append(np.array(starts), end)
    longest = int(lengths[0])
    # The longest texts come first, so those that can hold long periods are a beginning.
    live = [int(ends[np.searchsorted(-lengths, -3 * (1 << k), "right")]) for k in range(longest.bit_length())]
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(parts), longest, live):
        k = int(np.searchsorted(ends, start, "right")) - 1
        found[order[k]].append((start - starts[k], length, period))
    return found


def _without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  least: int = 24, periods: int = 3) -> DataFrame:
    """The runs of each document and its text without their repetitions.

    A run is a longest stretch of at least ``least`` words and ``periods`` (three or more) times
    its smallest period ``period``, in which words that many places apart are equal.  Words are
    the parts between ASCII white space, numbered from 0.  Returns one row per row of ``docs``:
    ``doc_id``, ``runs`` (``start, length, period``, by start and period) and ``collapsed``, the
    words joined by single spaces, keeping only the first period of each run.  Null, empty and
    blank texts have no runs and an empty ``collapsed``; null and repeated ids are kept, and other
    columns of ``docs`` are not read.
    """
    if periods < 3:
        raise ValueError("runs of fewer than three periods are not searched for")

    def answer(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        runs = [[r for r in found if r[1] >= max(least, periods * r[2])] for found in _search(texts)]
        return pd.DataFrame({
            "doc_id": pd.array(ids, "Int64"),
            "runs": [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
            "collapsed": [_without_repeats(w, found).decode() for w, found in zip(texts, runs)]})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, texts, held = [], [], 0
            for i, t in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids.append(i)
                texts.append(bytes(t).split())
                held += len(texts[-1])
                if held >= WORDS:
                    yield answer(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield answer(ids, texts)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return rows.mapInPandas(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
