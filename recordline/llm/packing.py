"""Pack tokenized documents into fixed-length training sequences: concatenate, then cut.

Pass one tokenizes each document once and writes its ids with the running
token count inside its task.  The tasks' totals, one row each, give every
task's global offset by a prefix sum.  Pass two cuts the concatenated stream
into windows of ``length`` ids; a document that crosses a window boundary
yields one piece per window.  Only the last sequence can be short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordline.session import work_path

LENGTH = 2048
END_ID = 1
#: Distinct words whose ids one worker process remembers.
CACHED_WORDS = 1_000_000
#: Stands between words of letters that are encoded together.
MARK = "7"
FINAL_PUNCTUATION = re.compile(r"(?<=[a-z0-9ß-öø-ÿ])[!-/:-@\[-`{-~]+(?=[ \n]|\Z)")

TOKENIZED = "part int, before long, doc_id long, doc_tokens long, ids binary"


class WordTokenizer:
    """Ids of whole texts, remembering the ids of each word.

    Holds for tokenizers that ignore case, whose pre-tokenizer never joins text
    across white space, drops the white space itself and parts letters and
    digits from punctuation, so a text's ids are its words' ids in a row.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.mark = self.encode(MARK)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Encode new words; those of letters alone many at a time, with a mark between them that tells where each ends."""
        letters = [w for w in words if w.isalpha()]
        self.known.update((w, self.encode(w).tobytes()) for w in words if not w.isalpha())
        for at in range(0, len(letters), 1000):
            some = letters[at : at + 1000]
            ids = self.encode("".join(f"{w} {MARK} " for w in some))
            ends = np.flatnonzero(ids == self.mark[0]).tolist() if len(self.mark) == 1 else []
            if len(ends) == len(some):
                found, starts = ids.tobytes(), [0, *(end + 1 for end in ends)]
                self.known.update((w, found[4 * i : 4 * k]) for w, i, k in zip(some, starts, ends))
            else:
                self.known.update((w, self.encode(w).tobytes()) for w in some)

    def texts(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known, split = self.known, [words_of(text) for text in texts]
        self.learn([w for w in set().union(*split) if w not in known])
        return [b"".join(map(known.__getitem__, words)) for words in split]


def words_of(text: str) -> list[str]:
    """The words, with final punctuation apart and in lower case, so that few differ."""
    if "<|" not in text and "Σ" not in text:  # special tokens match their own case only; Python's small sigma depends on its place
        text = FINAL_PUNCTUATION.sub(r" \g<0>", text.lower())
    return text.replace("\n", " ").split(" ")


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process; its word cache lives across tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = tokenizer(path).texts, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [x + end for x in encode([text or "" for text in rows.column(1).to_pylist()])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(starts),
                        rows.column(0),
                        pa.array(counts),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["part", "before", "doc_id", "doc_tokens", "ids"],
                )

    return run


def pack(docs: DataFrame, tokenizer_path: str | None = None, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``length`` ids.

    Reads ``doc_id`` and ``text`` (null text: empty, which still yields its
    end id).  One row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32`` (little-endian unsigned
    32-bit ids), ``doc_tokens`` (with the end id), ``sequence_id``, ``offset``
    in the sequence, and ``ids`` as packed bytes.
    Repeated rows are packed as often as they occur; no rows give no pieces.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "packing", unique=True)
    path = tokenizer_path or default_tokenizer()
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_tokenize(path, end_id), TOKENIZED)
        .write.option("compression", "zstd")
        .parquet(folder)
    )
    tokens = spark.read.schema(TOKENIZED).parquet(folder)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_offset"))
    placed = tokens.join(F.broadcast(offsets), "part").select(  # one row per task of pass one
        "doc_id", "doc_tokens", "ids", (F.col("part_offset") + F.col("before")).alias("at")
    )
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens")) - start
        ids = F.substr("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.crc32(ids).alias("ids_crc32"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
            ids.alias("ids"),
        )

    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("p"))
    return pieces.select(
        "doc_id", "p.start", "p.length", "p.ids_crc32", "doc_tokens", "p.sequence_id", "p.offset", "p.ids"
    )
