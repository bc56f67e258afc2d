"""Encode texts into SentencePiece ids, and decode them.

A model none of whose pieces crosses the marker at the start of a word splits
every word on its own.  So each batch of texts is cut into words, each distinct
word is segmented once, and the ids are joined back by the words' positions.
The table of distinct words is one batch's: a common one would send every text
or word through a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CROSSING = re.compile(f"[^{MARK}]{MARK}")
#: Texts where a single space isn't just the border of two words: those with several in a row, at an end, or a marker of their own.
SPACED = f"^ | $|  |{MARK}"
#: Bytes of text whose distinct words are segmented together.
BATCH_BYTES = 8 << 20
IDS = pa.list_(pa.int32())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A model, and whether it can segment texts word by word."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        probe = "   a\tﬁ  b "  # comes back marked but unchanged if the model doesn't normalise texts
        plain = self.model.normalize(probe) == (MARK + probe).replace(" ", MARK)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = plain and not any(map(CROSSING.search, pieces))

    def segment(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self.model.encode(texts.to_pylist(), num_threads=1), IDS)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of texts without nulls."""
        whole = pc.match_substring_regex(texts, SPACED if self.by_word else "")
        words = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        table = words.flatten().dictionary_encode()
        joined = self.segment(table.dictionary).take(table.indices)
        by_word = pa.ListArray.from_arrays(joined.offsets.take(words.offsets), joined.values)
        order = np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([by_word, self.segment(texts.filter(whole))]).take(pa.array(order))


_LOADED: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """One model per worker process."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``BATCH_BYTES`` together."""
    number = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    yield from (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``ids``: the ids of ``text`` as the SentencePiece library gives them, without begin or end ids.

    A null or empty text has no ids.  Every input row and column is kept; an
    input column named ``ids`` is replaced.
    """
    path = model or default_model()

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pieces(path).encode(part) for part in _parts(pc.fill_null(texts, ""))])

    return docs.withColumn("ids", F.arrow_udf(run, "array<int>")("text"))


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the text of its ``ids``; null or no ids give an empty text."""
    path = model or default_model()

    def run(ids: pa.Array) -> pa.Array:
        own = pieces(path).model.decode
        rows = (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else [] for row in ids)
        return pa.array([own(row) for row in rows], pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(run, "string")("ids"))
