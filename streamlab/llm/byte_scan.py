"""One pass of a table-driven transducer over UTF-8 text: words, capitals, code points, symbols, distinct words.

The transducer has two states, outside and inside a word.  Every byte belongs
to a kind; two small tables give, for a state and a kind, the next state and
what the byte puts out.  The next state depends on the kind alone, so the
state before every byte of a block is known at once and whole blocks are looked
up in the tables instead of stepping byte by byte.

Where a word begins and ends is put out too.  These spans go into a hash table
with open addressing.  Words that meet in a slot are compared byte by byte, so
equal hashes never merge different words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE, INNER, CAPITAL, SYMBOL, OTHER = range(5)
OUTSIDE, INSIDE = 0, 1
BEGINS, CODE_POINT, IS_CAPITAL, IS_SYMBOL = 1, 2, 4, 8

# Rows: outside, inside a word. Columns: space, inner byte of a character, capital, symbol, any other first byte.
NEXT_STATE = np.array([[OUTSIDE, INSIDE, INSIDE, INSIDE, INSIDE]] * 2, np.uint8)
OUTPUT = np.array(
    [
        [CODE_POINT, BEGINS, BEGINS | CODE_POINT | IS_CAPITAL, BEGINS | CODE_POINT | IS_SYMBOL, BEGINS | CODE_POINT],
        [CODE_POINT, 0, CODE_POINT | IS_CAPITAL, CODE_POINT | IS_SYMBOL, CODE_POINT],
    ],
    np.uint8,
)
# Bytes scanned at once, if no single text is longer, and bytes of words hashed at once.
BLOCK = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_kinds(symbols: bytes) -> np.ndarray:
    """The kind of each of the 256 bytes; ``symbols`` are ASCII."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x80:0xC0] = INNER
    kinds[ord("A") : ord("Z") + 1] = CAPITAL
    kinds[list(symbols)] = SYMBOL
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    return kinds


def _positions(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in consecutive spans of at least one byte each, and where each span begins among them."""
    begins = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - begins, lengths), begins


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    at, begins = _positions(starts, lengths)
    place = (np.arange(len(at)) - np.repeat(begins, lengths)).astype(np.uint64)
    spread = (data[at].astype(np.uint64) + np.uint64(1)) * (place * MIX | np.uint64(1))
    spread ^= spread >> np.uint64(29)
    return (np.add.reduceat(spread, begins) ^ (owner.astype(np.uint64) * MIX)) * MIX


def _inserted(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Indexes of the spans that a hash table keeps: one for each distinct word of each owner."""
    hashes = _hashes(data, starts, lengths, owner)
    bits = max(int(2 * len(starts)).bit_length(), 4)
    table, slots = np.full(1 << bits, -1), (hashes >> np.uint64(64 - bits)).astype(np.int64)
    waiting, kept = np.arange(len(starts)), []
    while len(waiting):
        slot = slots[waiting]
        free = table[slot] < 0
        table[slot[free]] = waiting[free]  # of several, one stays
        holder = table[slot]
        kept.append(waiting[holder == waiting])
        rest = holder != waiting
        waiting, holder = waiting[rest], holder[rest]
        alike = (hashes[waiting] == hashes[holder]) & (lengths[waiting] == lengths[holder]) & (owner[waiting] == owner[holder])
        if alike.any():
            own, begins = _positions(starts[waiting[alike]], lengths[waiting[alike]])
            other, _ = _positions(starts[holder[alike]], lengths[holder[alike]])
            alike[alike] = np.logical_and.reduceat(data[own] == data[other], begins)
        waiting = waiting[~alike]
        slots[waiting] = (slots[waiting] + 1) & ((1 << bits) - 1)
    return np.concatenate(kept) if kept else np.empty(0, np.int64)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different words each text (``owner`` of spans in ``data``) has.

    Long texts enter the table in parts; the words their parts kept then meet in one more table.
    """
    lengths = ends - starts
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // BLOCK)) + 1
    parts = [p for p in np.split(np.arange(len(starts)), cuts) if len(p)]
    kept = [p[_inserted(data, starts[p], lengths[p], owner[p])] for p in parts]
    if len(kept) > 1:
        all_kept = np.concatenate(kept)
        kept = [all_kept[_inserted(data, starts[all_kept], lengths[all_kept], owner[all_kept])]]
    return np.bincount(owner[kept[0]], minlength=texts) if kept else np.zeros(texts, np.int64)


def scan(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for the texts that lie in ``data`` between consecutive ``offsets``."""
    found, texts = kinds[data], len(offsets) - 1
    state = np.empty(len(data) + 1, np.uint8)  # before each byte, and after the last
    state[0], state[1:] = OUTSIDE, NEXT_STATE[OUTSIDE][found]
    after = state[1:].copy()
    state[offsets] = OUTSIDE  # every text begins outside a word
    output = OUTPUT.ravel()[state[:-1] * np.uint8(OUTPUT.shape[1]) + found]

    def count(bit: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(output & bit), offsets))

    starts = np.flatnonzero(output & BEGINS)
    # A word ends behind its last byte: the state after it is inside, but the next byte's is not, or begins a text.
    follows = np.r_[after[1:], np.uint8(OUTSIDE)][: len(after)]
    follows[offsets[(offsets > 0)] - 1] = OUTSIDE
    ends = np.flatnonzero((after == INSIDE) & (follows == OUTSIDE)) + 1
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return {
        "n_words": np.bincount(owner, minlength=texts),
        "n_distinct": distinct_words(data, starts, ends, owner, texts),
        "n_capitals": count(IS_CAPITAL),
        "n_chars": count(CODE_POINT),
        "n_symbols": count(IS_SYMBOL),
    }


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of binary ``texts`` and their offsets, in blocks of whole texts; nothing is copied."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK, side="right")) - 1, first + 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
