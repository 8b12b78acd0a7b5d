"""Words of Arrow text columns as numpy arrays, with 64-bit hashes, without Python strings.

Texts are handled as UTF-8 bytes, so a word class given by ASCII ranges plus "everything
else" is a table of 256 flags. All functions work on one slice of rows at a time; ``slices``
bounds the memory of a slice by bytes of text, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Words between ASCII white space: every byte but space and \t \n \v \f \r.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive rows: byte spans in ``data``, hashes, and each row's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than rows


def _powers(base: int, n: int, _known: dict = {}) -> np.ndarray:
    have = _known.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base & _MASK, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _known[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; a longer text is alone."""
    column = batch.column(batch.schema.get_field_index(text))
    offsets = text_bytes(column)[1]
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def in_slices(texts: Iterable[str | None], work: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join what ``work`` gives for slices of a list of texts: rows for words, and first words.

    Only the joined result is held in full, not what it takes to hash a slice.
    """
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    found, first = [], [np.zeros(1, np.int64)]
    for part in slices(batch, "text"):
        words, bounds = work(part.column("text"))
        found.append(words.astype(np.int32))
        first.append(bounds[1:] + first[-1][-1])
    return np.concatenate(found), np.concatenate(first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offset of each row; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any span of 64-bit values through ``sum_hashes``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


def sum_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans; equal values give equal hashes wherever they stand."""
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words_of(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find and hash the words of every row; words never run across rows."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    before[bounds] = False
    after[bounds - 1] = False
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    hashes = sum_hashes(prefix_sums(BYTE_CODES[data]), starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def run_hashes(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; entry i is the run that starts at i.

    Runs may cross rows: callers leave out those that start within ``length - 1`` of a row's end.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, (seed + length) & _MASK, np.uint64)
    for k in range(length):
        total *= np.uint64(_BASE)
        total += values[k : k + n]
    return mix(total)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def within_rows(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Flags of the ``n`` run starts whose run of ``length`` stays inside its row."""
    inside = np.ones(n, bool)
    for k in range(1, length):
        cut = first[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return inside


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each word, from the rows' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
