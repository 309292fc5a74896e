"""Words, lines and word shingles of whole texts, hashed many documents at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts arrive as Arrow string columns; their bytes are hashed with array
operations, so no Python object is made for a word. Memory follows ``CHUNK_BYTES`` and not the
length of a text: long texts are hashed piece by piece, cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: The separators of words, as a regular expression and as bytes.
SEPARATORS = r"[\x20\x09-\x0D]+"
SEPARATOR_BYTES = bytes([0x20, *range(0x09, 0x0E)])

CHUNK_BYTES = 1 << 18
_PRIME = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

_is_separator = np.zeros(256, bool)
_is_separator[list(SEPARATOR_BYTES)] = True
#: For words of letters and digits alone: all other ASCII characters part them.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread over the whole range, one to one."""
    v = values ^ (values >> np.uint64(32))
    v = v * np.uint64(_STEP)
    v ^= v >> np.uint64(29)
    v = v * np.uint64(_PRIME)
    return v ^ (v >> np.uint64(32))


_codes = mixed(np.arange(1, 257, dtype=np.uint64))
_codes[65:91] = _codes[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_powers_up = _powers(_PRIME, CHUNK_BYTES + 1)
_powers_down = _powers(pow(_PRIME, -1, 1 << 64), CHUNK_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one entry more than texts).

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash_run(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``: a polynomial in the bytes, whatever the place of the run."""
    if len(data) > CHUNK_BYTES:  # a single word longer than a chunk
        up, down = _powers(_PRIME, len(data) + 1), _powers(pow(_PRIME, -1, 1 << 64), len(data) + 1)
    else:
        up, down = _powers_up, _powers_down
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes[data] * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def hash_words(texts: pa.Array, separator: np.ndarray = _is_separator) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word (one entry more than texts).

    Letters A to Z count as a to z. ``separator`` says for each byte whether it parts words.
    """
    data, offsets = text_bytes(texts)
    inner = np.zeros(len(data) + 1, bool)  # where a text starts, words end
    inner[offsets] = True
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):
            cuts = np.flatnonzero(separator[data[at:end]] | inner[at + 1 : end + 1])
            if len(cuts):
                end = at + int(cuts[-1]) + 1
            else:
                rest = np.flatnonzero(separator[data[end:]] | inner[end + 1 :])
                end = end + int(rest[0]) + 1
        piece = data[at:end]
        word = ~separator[piece]
        before = np.empty(len(piece), bool)
        before[0], before[1:] = True, ~word[:-1]
        starts = np.flatnonzero(word & (before | inner[at:end]))
        after = np.empty(len(piece), bool)
        after[-1], after[:-1] = True, ~word[1:]
        ends = np.flatnonzero(word & (after | inner[at + 1 : end + 1])) + 1
        hashes.append(_hash_run(piece, starts, ends))
        places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole sequence as the only shingle; one without words has none.
    """
    words, first = hash_words(texts)
    weights = mixed(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        full += words[i : i + len(full)] * weights[i]
    full = mixed(full)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(full[start : end - width + 1]))
        elif end > start:
            part = (words[start:end] * weights[: end - start]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([part + np.uint64(end - start)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller batches whose texts sum to about ``most_bytes``, one row at least."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column).cast(pa.large_string())).fill_null(0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
