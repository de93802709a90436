"""Finds benchmark items that stand in documents, exactly or with edits.

No match within the allowed edits is lost, wherever the edits fall:

1. Pieces.  An item is cut into one piece more than it may have edits.  In every match, some piece then stands
   without edits, it and the next piece have one edit at most, it and the next two have two, and so on to the
   item's end: edits minus pieces, summed from the item's start, fall below zero at its end, so they have a last
   highest point, and that piece follows it (the pigeonring principle, Qin and Xiao 2018).
2. Seeds.  If a piece has no edit and the next has one at most, then the next either begins as it should, or
   has its edit there and goes on as it should, at most one letter off.  Either way a fixed choice of letters agrees, which
   hash tables find.
3. Stretches of more and more pieces from there on fit into a machine word.  A bit-parallel edit distance tests
   them for many places at once.
4. What is left is verified by the exact edit distance of the whole item to the text around it.

Short items would match ordinary prose, so they are found only where they are a whole line.

Looking a text up takes the same time for few and many items; the places that agree by chance grow with
their number.  The benchmark is read in blocks, so its tables stay small in every worker; documents are
never shuffled.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.llm.tokens import once_per_worker

ITEMS_AT_ONCE = 5_000
STEP = 1 << 17  # letters looked up together
LETTERS_AT_ONCE = 1 << 20
PLACES_AT_ONCE = 1 << 15
CHECKS = (32, 10), (32, 17), (64, 49)  # bits of a word, and most letters tested in it: 15 fewer at least
MIX = np.uint64(0x9E3779B97F4A7C15)


_PLAIN = bytes(range(9)) + b"     " + bytes(range(14, 65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def plain(text: str) -> str:
    """A-Z lower-cased and each line break or tab a space; positions stay the same."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).decode("utf-8", "surrogatepass")


def best_place(item: str, window: str) -> tuple[int, int]:
    """Least edits that turn ``item`` into some part of ``window``, and where that part ends (bit-parallel, Myers 1999)."""
    m = len(item)
    at: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, (m, 0)
    for end, c in enumerate(window, 1):
        eq = at.get(c, 0)
        cross = (((eq & up) + up) ^ up) | eq
        high = down | (full & ~(cross | up))
        low = up & cross
        score += bool(high & last) - bool(low & last)
        high, low = (high << 1) & full, (low << 1) & full
        eq |= down
        up, down = low | (full & ~(eq | high)), high & eq
        if score < best[0]:
            best = score, end
    return best


def edits_within(item: str, window: str, most: int) -> int | None:
    """Least edits that turn ``item`` into some part of ``window``, or None above ``most``."""
    edits, _ = best_place(item, window)
    return edits if edits <= most else None


def letters_of(text: str) -> np.ndarray:
    """The lowest byte of each letter; letters that share it only add places to verify."""
    return (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") & 255).astype(np.uint8)


def eights_of(letters: np.ndarray) -> np.ndarray:
    """The eight letters from each place on as one number, the first in its lowest byte; zeros follow the end."""
    padded = np.concatenate([letters, np.zeros(7, np.uint8)])
    return np.ndarray(len(letters), "<u8", padded, strides=(1,)).copy()


def first_of(eights: np.ndarray, n: int) -> np.ndarray:
    return eights & np.uint64((1 << 8 * n) - 1)


def hashes_of(eights: np.ndarray, n: int) -> np.ndarray:
    """A 32-bit hash of the first ``n`` letters of each number; high bits depend on all letters."""
    return ((first_of(eights, n) << np.uint64(8 * (8 - n) % 64)) * MIX >> np.uint64(32)).astype(np.uint32)


def in_blocks(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in arrays of about ``PLACES_AT_ONCE``."""
    held, size = [], 0
    for pair in found:
        held.append(pair)
        size += len(pair[0])
        if size >= PLACES_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


class Seeds:
    """Pieces by their last ``first`` letters and ``then`` letters of the next piece, which a text has after a ``gap``."""

    def __init__(self, first: int, gap: int, then: int, eights: np.ndarray, skipped: np.ndarray, pieces: np.ndarray,
                 begins: np.ndarray, offsets: np.ndarray):
        """``pieces`` start at ``begins`` in ``eights``, their seeds ``offsets`` later, with ``skipped`` letters for the gap."""
        self.first, self.second, self.then = first, first + gap, then
        bits = min(22, (64 * len(pieces)).bit_length())
        self.shift = np.uint32(32 - bits)
        here, later = eights[begins + offsets], eights.take(begins + offsets + first + skipped, mode="clip")
        slots = (hashes_of(here, first) + hashes_of(later, then)) >> self.shift
        order = np.argsort(slots, kind="stable")
        self.codes, self.pieces, self.offsets = self.code(here, later)[order], pieces[order], offsets[order]
        self.used = np.zeros(1 << bits, np.uint8)
        self.used[slots] = 1
        self.sizes = np.bincount(slots >> 4, minlength=1 << bits - 4)  # fewer slots stay in the processor's cache
        self.ends = np.cumsum(self.sizes)

    def code(self, here: np.ndarray, later: np.ndarray) -> np.ndarray:
        return first_of(here, self.first) | first_of(later, self.then) << np.uint64(8 * self.first)

    def slots(self, hashes: dict[int, np.ndarray], n: int) -> np.ndarray:
        """The slot in ``used`` of each of the first ``n`` places of a text."""
        slots = hashes[self.first][:n] + hashes[self.then][self.second:self.second + n]
        slots >>= self.shift
        return slots.astype(np.int64)

    def near(self, eights: np.ndarray, at: np.ndarray, slots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(piece, where it starts) for the seeds that stand at some places, in blocks."""
        codes, sizes, ends = self.code(eights[at], eights[at + self.second]), self.sizes[slots >> 4], self.ends[slots >> 4]
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(sizes) // PLACES_AT_ONCE)) + 1):
            n = sizes[some]
            which, places = np.repeat(ends[some] - np.cumsum(n), n) + np.arange(n.sum()), np.repeat(some, n)
            same = self.codes[which] == codes[places]
            which = which[same]
            yield self.pieces[which], at[places[same]] - self.offsets[which]


class Stretches:
    """Edit distances of stretches of the items to many places at once."""

    def __init__(self, letters: np.ndarray):
        # from each 16th letter on, the places of each letter among the next 64; letters that share a cell only add places
        at, place = np.zeros((len(letters) // 16 + 1) * 32, np.uint64), np.arange(len(letters))
        for back in range(4):
            cell = (place // 16 - back) * 32 + (letters & 31)
            np.bitwise_or.at(at, cell[cell >= 0], np.uint64(1) << (place % 16 + 16 * back).astype(np.uint64)[cell >= 0])
        self.at = {32: at.astype(np.uint32), 64: at}

    def close(self, begins: np.ndarray, sizes: np.ndarray, most: np.ndarray, eights: np.ndarray, starts: np.ndarray,
              bits: int) -> np.ndarray:
        """Whether a stretch stands right at a start with at most so many edits (bit-parallel, as in ``best_place``)."""
        at = self.at[bits]
        word = at.dtype.type
        one, rows = word(1), (begins // 16 * 32).astype(np.uint64)
        shift = (bits - sizes - begins % 16).astype(word)
        used = ~word(0) << (bits - sizes).astype(word)  # stretches end at the highest bit
        up, down, best = used, np.zeros(len(rows), word), sizes.astype(np.int16)
        first = int((sizes - most).min(initial=bits))
        for i in range(int((sizes + most).max(initial=0))):
            if i % 8 == 0:
                ahead = eights.take(starts + i, mode="clip")
            cell = ahead & np.uint64(31)
            cell += rows
            ahead >>= np.uint64(8)
            eq = at.take(cell.view(np.int64), mode="clip")
            eq <<= shift
            eq &= used
            high = eq & up
            high += up
            high ^= up
            high |= eq
            low = up & high
            high |= up
            np.invert(high, out=high)
            high |= down
            high <<= one
            high |= one  # the stretch starts right here: each letter before it is an edit
            low <<= one
            eq |= down
            down = high & eq
            eq |= high
            up = np.invert(eq, out=eq)
            up |= low
            if i + 1 >= first:
                edits = np.bitwise_count(up & used).astype(np.int16)
                edits -= np.bitwise_count(down & used)
                edits += i + 1
                np.minimum(best, edits, out=best)
        return best <= most


class Matcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, least_length: int = 0):
        self.items = [(i, plain(t)) for i, t in items if t and len(t) >= least_length]
        self.lines: dict[str, list[int]] = defaultdict(list)  # items that have to be a whole line
        for i, t in items:
            if t and len(t) < least_length and plain(t).strip(" "):
                self.lines[plain(t).strip(" ")].append(i)
        self.most = [int(max_edits * len(t)) for _, t in self.items]
        self.seeds: list[Seeds] = []
        if self.items:
            self._cut(letters_of("".join(t for _, t in self.items)))

    def _cut(self, letters: np.ndarray) -> None:
        lengths, n = np.array([len(t) for _, t in self.items]), np.array(self.most) + 1
        self.owners = np.repeat(np.arange(len(n)), n)
        order, last = np.arange(len(self.owners)), (np.cumsum(n) - 1)[self.owners]
        # nothing behind the last piece can be compared, so it is longer
        even = (lengths - np.minimum(7, lengths // 16))[self.owners]
        self.offsets = (order - last + n[self.owners] - 1) * even // n[self.owners]
        self.begins = self.offsets + (np.cumsum(lengths) - lengths)[self.owners]
        ends = np.append(self.begins[1:], len(letters))
        sizes = ends - self.begins
        self.stretches, self.checks = Stretches(letters), []
        for bits, longest in CHECKS:
            upto = np.maximum(order, np.minimum(last, np.searchsorted(ends, self.begins + longest, "right") - 1))
            self.checks.append((bits, np.minimum(ends[upto] - self.begins, longest), upto - order))

        following = np.where(order < last, np.append(sizes[1:], 0), 0)
        begin = np.minimum(2, following // 2)
        then = np.minimum(2, following - begin)
        whole, part, none, edited = np.minimum(sizes, 7 - begin), np.minimum(sizes, 7 - then), 0 * begin, begin > 0
        shapes = [(order, whole + begin, none, none, sizes - whole)]
        shapes += [tuple(x[edited] for x in (order, part, begin + more, then, sizes - part)) for more in (-1, 0, 1)]
        eights = eights_of(letters)
        for pieces, first, gap, second, offsets in shapes:
            kinds = first * 256 + gap * 16 + second
            for kind in np.unique(kinds).tolist():
                own = kinds == kind
                p = pieces[own]
                self.seeds.append(Seeds(kind // 256, kind // 16 % 16, kind % 16, eights, begin[p], p, self.begins[p], offsets[own]))

    def near(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(piece, where it starts) for all seeds in a text."""
        for at in range(0, len(letters), STEP):
            n = min(STEP, len(letters) - at)
            eights = eights_of(np.concatenate([letters[at:at + n + 32], np.zeros(32, np.uint8)]))
            hashes = {k: hashes_of(eights, k) for k in {k for s in self.seeds for k in (s.first, s.then)}}
            for i in range(0, len(self.seeds), 8):
                some = self.seeds[i:i + 8]
                slots, marks = [s.slots(hashes, n) for s in some], np.zeros(n, np.uint8)
                for k, s in enumerate(some):
                    marks |= s.used.take(slots[k], mode="clip") << k
                marked = np.flatnonzero(marks != 0)
                marks = marks[marked]
                for k, s in enumerate(some):
                    own = marked[marks & 1 << k != 0]
                    for pieces, starts in s.near(eights, own, slots[k][own]):
                        yield pieces, starts + at

    def close(self, found: Iterator[tuple[np.ndarray, np.ndarray]], eights: np.ndarray, bits: int, sizes: np.ndarray,
              most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Those places where a piece and what follows it stand with few enough edits."""
        for pieces, starts in in_blocks(found):
            close = self.stretches.close(self.begins[pieces], sizes[pieces], most[pieces], eights, starts, bits)
            yield pieces[close], starts[close]

    def windows(self, letters: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, from, to): stretches that hold every match, sorted, those of one item apart."""
        if not self.items:
            return []
        found, eights = self.near(letters), eights_of(letters)
        for check in self.checks:
            found = self.close(found, eights, *check)
        places = {place for pieces, starts in found
                  for place in zip(self.owners[pieces].tolist(), (starts - self.offsets[pieces]).tolist())}
        merged: list[tuple[int, int, int]] = []
        for k, a, b in sorted((k, a - self.most[k], a + len(self.items[k][1]) + self.most[k]) for k, a in places):
            if merged and merged[-1][0] == k and a <= merged[-1][2]:
                merged[-1] = k, merged[-1][1], max(b, merged[-1][2])
            else:
                merged.append((k, a, b))
        return merged

    def whole_lines(self, text: str) -> dict[int, int]:
        """The first place of each short item that is a line of ``text``."""
        longest, start, found = max(map(len, self.lines), default=0), 0, {}
        for line in text.split("\n") if self.lines else ():
            words = line.strip(" \t\v\f\r")
            if 0 < len(words) <= longest:
                for i in self.lines.get(plain(words), ()):
                    found.setdefault(i, start + line.index(words))
            start += len(line) + 1
        return found

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text position, item id, start, edits), the best place of each text and item."""
        found = [(n, i, start, 0) for n, t in enumerate(texts) for i, start in self.whole_lines(t or "").items()]
        plains = [plain(t) if t else "" for t in texts]
        first, size = 0, 0
        for n, text in enumerate(plains):
            size += len(text) + 1
            if size >= LETTERS_AT_ONCE or n == len(plains) - 1:
                found += [(first + i, *rest) for i, *rest in self._find(plains[first:n + 1])]
                first, size = n + 1, 0
        return found

    def _find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for k, a, b in self.windows(letters_of("\0".join(texts))):
            item_id, item = self.items[k]
            for n in range(max(0, int(np.searchsorted(starts, a, "right")) - 1), int(np.searchsorted(starts[:-1], b))):
                at = max(0, a - int(starts[n]))
                window = texts[n][at:b - int(starts[n])]
                edits, end = best_place(item, window)
                if edits <= self.most[k]:
                    _, size = best_place(item[::-1], window[:end][::-1])
                    place = edits, at + end - size
                    best[n, item_id] = min(best.get((n, item_id), place), place)
        return [(n, item_id, start, edits) for (n, item_id), (edits, start) in best.items()]


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", *, max_edits: float = 0.2,
               least_length: int = 20) -> DataFrame:
    """``docs`` with a column ``matches``: an array of ``item_id, start, edits``, empty for clean documents.

    An item matches where its text stands in the document with at most ``max_edits`` edits per
    letter, and every such item is found, with its best place; case and kind of white space don't count.  Items under ``least_length`` letters
    match where they are a whole line, without edits.  Blank and null items and null and empty texts match
    nothing.  Repeated rows each get their matches; a column named ``matches`` is replaced.
    """
    spark = docs.sparkSession
    found, block = F.array().cast("array<struct<item_id:long,start:long,edits:long>>"), []

    def of(rows: list[tuple[int, str]]):
        shared, name = spark.sparkContext.broadcast(rows), uuid.uuid4().hex

        @F.pandas_udf("array<struct<item_id:long,start:long,edits:long>>")
        def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = once_per_worker(("items", name), lambda: Matcher(shared.value, max_edits, least_length))
            for texts in batches:
                out: list[list] = [[] for _ in range(len(texts))]
                for n, item, start, edits in matcher.find(list(texts)):
                    out[n].append({"item_id": item, "start": start, "edits": edits})
                yield pd.Series(out)

        return matches(F.col(text))

    usable = items.select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t")).where(
        F.col("i").isNotNull() & (F.length("t") > 0))
    for row in usable.toLocalIterator():
        block.append((row["i"], row["t"]))
        if len(block) == ITEMS_AT_ONCE:
            found, block = F.concat(found, of(block)), []
    if block:
        found = F.concat(found, of(block))
    return docs.withColumn("matches", found)
