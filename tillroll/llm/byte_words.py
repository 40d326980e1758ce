"""Words and their hashes for whole Arrow batches of text, in numpy.

Texts are handled as UTF-8 bytes, side by side in one buffer. Every separator is an ASCII
character, so words can be told apart without decoding anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
# All of ASCII but letters.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[97:123] = NOT_LETTERS[65:91] = False

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD1342543DE82EF95)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number spread over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts and ends; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body, bounds


def slices(bounds: np.ndarray, most: int = 200_000, most_rows: int = 100_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1, first + 1)
        last = min(last, first + most_rows, rows)
        yield first, last
        first = last


def word_hashes(
    body: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z lower-cased, and the number of words of each row.

    With ``stem``, only the first so many bytes of a word count.
    """
    start, end = int(bounds[0]), int(bounds[-1])
    own = body[start:end]
    inside = ~space[LOWER][own]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[1:-1] - start
    edges = edges[edges < len(own)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    per_row = np.diff(np.searchsorted(starts, bounds - start))
    if not len(starts):
        return np.zeros(0, np.uint64), per_row
    values = np.where(space[LOWER], np.uint64(0), _BYTE[LOWER])[own]
    if stem:
        place = np.arange(len(own), dtype=np.int64)
        place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(own))))
        values[place >= stem] = 0
    # Each byte is weighed by its place among all, and each word is then moved back to the front.
    ahead, back = weights(len(own))
    values *= ahead
    return mix(np.add.reduceat(values, starts) * back[starts]), per_row


_FEW = 1 << 18


def weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the first ``n`` bytes of a text, and what brings a word that starts there to the front."""
    if n <= _FEW:
        return _WEIGHTS[0][:n], _WEIGHTS[1][:n]
    return powers(n)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ahead, back = np.full(n, _STEP, np.uint64), np.full(n, _STEP_BACK, np.uint64)
    back[:1] = 1
    return np.cumprod(ahead), np.cumprod(back)


_WEIGHTS = powers(_FEW)
