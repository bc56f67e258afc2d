"""SentencePiece ids against the library's own; all texts are made up."""

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from recordline.llm import pieces


def test_ids_and_texts_equal_the_library(docs, prose, spark):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    odd = [None, "", " ", "  ", "a ", " a", "▁a b▁▁ c", "a\t b\r\n\n c", "\x00 ﬁ ａ é", "<s> </s> <unk> <0x0A>",
           "x" * 5000, "　a \xa0b", "\U0001f600 \U0001f600‍", prose(1, 20_000), "same same same"]
    texts = dict(enumerate([*odd, *(prose(k, 50) + " \n" for k in range(40))]))
    rows = pieces.decode(pieces.encode(docs([*texts.items(), (14, odd[14]), (None, "no id")]))).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = library.encode(row.text or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))
    assert pieces.encode(docs({})).count() == 0


def test_words_are_segmented_once_and_spaced_texts_whole(monkeypatch):
    own, asked = pieces.Pieces(pieces.default_model()), []
    segment = own.segment
    monkeypatch.setattr(own, "segment", lambda texts: asked.append(texts.to_pylist()) or segment(texts))
    texts = ["a b a", " a", "b a", "", "a  b"]
    assert own.encode(pa.array(texts)).to_pylist() == own.model.encode(texts)
    assert asked == [["a", "b", ""], [" a", "a  b"]]
    own.by_word = False  # as for a model whose pieces cross words
    assert own.encode(pa.array(texts)).to_pylist() == own.model.encode(texts)
    assert asked[2:] == [[], texts]


def test_batches_are_cut_by_bytes(monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_BYTES", 10)
    texts = ["abc", "", "d" * 25, "é" * 4, "x", "y"]
    parts = [part.to_pylist() for part in pieces._parts(pa.array(texts))]
    assert sum(parts, []) == texts and len(parts) == 3
    assert [part.to_pylist() for part in pieces._parts(pa.array([], pa.string()))] == [[]]
