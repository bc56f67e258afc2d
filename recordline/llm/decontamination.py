"""Find benchmark items inside documents, also where some words were changed.

Item-sized windows of words are embedded by a random walk: at every step the
current word is copied out, and a random bit of that word decides whether the
walk moves on.  Two word sequences a few edits apart fall back into step, so
edit distance becomes Hamming distance.  Several samples of the walk's output
serve as hash keys; windows that share a key with an item's window are then
compared word by word with the exact edit distance.

Windows begin at local minima of the word hashes, which fall on the same words
in an item and in a document that contains it.  Items too short to hold such a
word for certain are compared with windows at every word, and the shortest
items are looked up verbatim.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordline.llm.word_hashes import ALPHANUMERIC, hash_words, mix, slices

WORD = r"[^\x00-/:-@\[-`{-\x7F]+"  # letters and digits, and everything beyond ASCII
MIN_WORDS = 8  # with edits, shorter items can't be told from coincidence; they are found verbatim only
MAX_EDITS = 0.2  # word edits per word of the item
APART = 8  # among this many adjacent words, at least one begins a window
SAMPLES, SAMPLED = 8, 4  # hash keys per window, and walk outputs per key
SPACING = 3  # steps between a key's outputs; an edit seldom falls between outputs this close
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, to tell the order of outputs apart
ITEMS = 20_000  # benchmark items searched for in one pass over the documents
FOUND = "doc_id long, item_id long, first_word int, edits int"


def window_starts(words: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest hash among some ``APART`` adjacent words that include it."""
    if len(words) < APART:
        return np.ones(len(words), bool)
    runs = np.lib.stride_tricks.sliding_window_view(words, APART)
    marked = np.zeros(len(words), bool)
    marked[np.arange(len(runs)) + runs.argmin(axis=1)] = True
    return marked


def window_size(words: int) -> int:
    """The largest power of two that leaves ``APART`` places for a window in an item, or else half of it."""
    return 1 << max(words - APART + 1, words // 2).bit_length() - 1


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``SAMPLES`` keys per window: hashes of a few nearby outputs of the window's random walk, from its start to its end."""
    steps = 3 * size // 2  # by then, few walks have left the window
    spacing = max(min(SPACING, steps // SAMPLED), 1)
    firsts = np.linspace(0, steps - spacing * (SAMPLED - 1) - 1, SAMPLES).astype(int).tolist()
    sampled = [range(first, first + spacing * SAMPLED, spacing) for first in firsts]
    keys = np.zeros((SAMPLES, len(starts)), np.uint64)
    padded, at, end = np.append(words, np.uint64(0)), starts.copy(), np.minimum(starts + size, len(words))
    for step in range(max(map(max, sampled)) + 1):
        word = padded[at]
        for sample in range(SAMPLES):
            if step in sampled[sample]:
                keys[sample] = keys[sample] * FACTOR + word
        moves = (mix(word ^ np.uint64(step)) if step >= 64 else word >> np.uint64(step)) & np.uint64(1)
        at = np.minimum(at + moves.view(np.int64), end)
    return mix(keys + np.arange(SAMPLES, dtype=np.uint64)[:, None])


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        joined = joined * FACTOR + words[k : k + len(joined)]
    return mix(joined)


def edits_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some run of ``words``, and where that run ends."""
    row = np.zeros(len(words) + 1, np.int64)
    steps = np.arange(len(words) + 1)
    for number, word in enumerate(item, 1):
        best = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[number], best]) - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


@dataclass(frozen=True)
class Benchmark:
    """Items' words, and per window size the sorted keys with the item and place each stands for.

    Keys are kept apart by whether documents need a window at every word.
    ``short`` has the sorted hashes of items under ``MIN_WORDS`` words with their items, by number of words.
    """

    ids: list[int]
    words: list[np.ndarray]
    keys: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray, np.ndarray]]
    marks: dict[tuple[int, bool], np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: list[int], texts: list[str]) -> Benchmark:
    words, borders = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    items = [words[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)]
    parts: dict[tuple[int, bool], list[tuple]] = {}
    for number, item in enumerate(items):
        if len(item) >= MIN_WORDS:
            size = window_size(len(item))
            places = len(item) - size + 1
            everywhere = places < APART
            starts = np.arange(places) if everywhere else np.flatnonzero(window_starts(item)[:places])
            for keys in walk_keys(item, starts, size):
                parts.setdefault((size, everywhere), []).append((keys, np.full(len(keys), number), starts))
    index, marks, short = {}, {}, {}
    for kind, rows in parts.items():
        keys, numbers, places = (np.concatenate(column) for column in zip(*rows, strict=True))
        order = np.argsort(keys)
        index[kind] = keys[order], numbers[order], places[order]
        marks[kind] = np.zeros(1 << 20, bool)
        marks[kind][keys >> np.uint64(44)] = True
    for size in range(1, MIN_WORDS):
        if numbers := [number for number, item in enumerate(items) if len(item) == size]:
            keys = np.concatenate([sequence_hashes(items[number], size) for number in numbers])
            order = np.argsort(keys)
            short[size] = keys[order], np.array(numbers)[order]
    return Benchmark(ids, items, index, marks, short)


def _proposed(words: np.ndarray, bench: Benchmark) -> set[tuple[int, int]]:
    """(item, word at which it would begin) for windows that share a key with the item."""
    found, minima = set(), np.flatnonzero(window_starts(words))
    for (size, everywhere), (keys, numbers, places) in bench.keys.items():
        starts = np.arange(len(words)) if everywhere else minima
        for own in walk_keys(words, starts, size):
            likely = np.flatnonzero(bench.marks[size, everywhere][own >> np.uint64(44)])
            low, high = (np.searchsorted(keys, own[likely], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                at = starts[likely[k]]
                found.update((int(numbers[m]), int(at - places[m])) for m in range(low[k], high[k]))
    return found


def _verbatim(words: np.ndarray, borders: np.ndarray, bench: Benchmark) -> Iterator[tuple[int, int, int]]:
    """(text, item, first word) wherever a short item stands word for word."""
    for size, (keys, numbers) in bench.short.items():
        own = sequence_hashes(words, size)
        low, high = (np.searchsorted(keys, own, side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        texts = np.searchsorted(borders, at, "right") - 1
        inside = at + size <= borders[texts + 1]
        for begin, text in zip(at[inside].tolist(), texts[inside].tolist(), strict=True):
            for number in numbers[low[begin] : high[begin]].tolist():
                if np.array_equal(words[begin : begin + size], bench.words[number]):
                    yield text, number, begin - int(borders[text])


def leaks(texts: pa.Array, bench: Benchmark) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, edits) with the fewest edits for each text and item."""
    for first, some in slices(texts):
        words, borders = hash_words(some, ALPHANUMERIC)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for k, number, place in _verbatim(words, borders, bench):
            best.setdefault((k, number), (0, place))
        for number, begin in _proposed(words, bench):
            item = bench.words[number]
            most = int(MAX_EDITS * len(item))
            text = int(np.searchsorted(borders, begin + len(item) // 2, "right")) - 1
            for k in {text, int(np.searchsorted(borders, max(begin, 0), "right")) - 1}:
                if 0 <= k < len(some) and best.get((k, number), (1, 0))[0]:
                    low, high = max(begin - most, borders[k]), min(begin + len(item) + most, borders[k + 1])
                    here = words[low:high]
                    if np.count_nonzero(np.isin(item, here, invert=True)) > most:
                        continue  # every word that is missing here costs an edit
                    edits, end = edits_within(item, here)
                    if edits <= most and (edits, 0) < best.get((k, number), (most + 1, 0)):
                        best[k, number] = edits, int(max(low + end - len(item) - borders[k], 0))
        yield from ((first + k, number, place, edits) for (k, number), (edits, place) in best.items())


def _search(bench):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted(leaks(batch.column(1), bench.value))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([bench.value.ids[f[1]] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.int32()),
                    pa.array([f[3] for f in found], pa.int32()),
                ],
                names=["doc_id", "item_id", "first_word", "edits"],
            )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, items: int = ITEMS) -> DataFrame:
    """Documents that contain a benchmark item with at most ``MAX_EDITS`` word edits per word.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of letters and digits; the case of A-Z and
    punctuation don't count.  Null texts hold nothing.  Items of fewer than
    ``MIN_WORDS`` words are found where they stand word for word.  The benchmark is sent to the
    tasks in blocks of about ``items`` items, with one pass over the documents
    per block.  Returns ``doc_id``, ``item_id``, ``first_word`` and ``edits``,
    one row per document row and item found.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    blocks = known.count() // items + 1
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        bench = spark.sparkContext.broadcast(index_items([r.item_id for r in rows], [r.text for r in rows]))
        here = texts.mapInArrow(_search(bench), FOUND)
        found = here if blocks == 1 else found.union(here)
    return found
