"""Hash the words and word shingles of many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed together in groups of about this many bytes.
TOGETHER = 150_000
POWERS = 1 << 12  # positions in a word after which its letter weights repeat

_RANDOM = np.random.default_rng(20240229)
_LETTERS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, POWERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256)
_FOLD[65:91] += 32  # A-Z to a-z


def letter_values(separators: bytes) -> np.ndarray:
    """A value per byte, equal for both cases of A-Z, and 0 for bytes between words."""
    values = _LETTERS[_FOLD]
    values[list(separators)] = 0
    return values


#: Words end at white space only.
SPACED = letter_values(b" \t\n\v\f\r")
#: Words are runs of letters and digits; bytes of non-ASCII letters count as letters.
ALPHANUMERIC = letter_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a published finaliser for 64-bit hashes)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts that hold about ``TOGETHER`` bytes, with the number of the first."""
    sizes = np.cumsum([0 if t is None else t for t in pc.binary_length(texts).to_pylist()])
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, done + TOGETHER)))
        yield first, texts.slice(first, end - first)
        first = end


def hash_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end among them."""
    plain = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    borders = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
    data = np.frombuffer(plain.buffers()[2] or b"", np.uint8)[borders[0] : borders[-1]]
    borders = borders - borders[0]
    letters = values[data]
    begins = letters != 0
    begins[1:] &= letters[:-1] == 0
    inner = borders[1:-1][borders[1:-1] < len(data)]
    begins[inner] = letters[inner] != 0
    starts = np.flatnonzero(begins)
    if not starts.size:
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths) if starts[0] == 0 else None
    if place is None:
        place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
        letters = letters[starts[0] :]
    words = np.add.reduceat(letters * _PLACES[place & (POWERS - 1)], starts - starts[0])
    return mix(words), np.searchsorted(starts, borders)


def hash_shingles(words: np.ndarray, borders: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle."""
    weights = _PLACES[:width]
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined += words[k : k + len(joined)] * weights[k]
    joined = mix(joined)
    found = []
    for first, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if end - first >= width:
            found.append(np.unique(joined[first : end - width + 1]))
        elif end > first:
            short = (words[first:end] * weights[: end - first]).sum(dtype=np.uint64) + np.uint64(end - first)
            found.append(mix(np.array([short], np.uint64)))
        else:
            found.append(joined[:0])
    return found
