"""Shards, packed sequences and widespread lines."""

import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from recordline.llm.line_spread import remove_widespread_lines
from recordline.llm.packing import WordTokenizer, default_tokenizer, pack
from recordline.llm.shards import HashRange, shard_documents, smallest_capacity


def test_capacity_is_the_smallest_of_all_contiguous_partitions():
    sizes = [5, 9, 2, 7, 7, 1, 8, 3, 3, 6]
    ranges = [HashRange(k, k, size, 0) for k, size in enumerate(sizes)]
    largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)), strict=True))
    for shards in range(1, 6):
        cuts, inside = smallest_capacity(ranges, shards)
        assert not inside
        assert largest(cuts) == min(largest(c) for c in combinations(range(1, len(sizes)), shards - 1))


def test_shards_keep_equal_texts_together_and_number_rows(docs, prose):
    texts = {i: prose(i % 60, 30) for i in range(200)} | {i: "copy " * 200 for i in range(300, 340)} | {400: None, 401: ""}
    rows, text_shards, shards = shard_documents(docs(texts), 6).collect(), {}, {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text.encode()))
        text_shards.setdefault(text, set()).add(r.shard)
        shards.setdefault(r.shard, []).append(r)
    assert all(len(found) == 1 for found in text_shards.values())
    assert sorted(shards) == list(range(6))
    assert all(sorted(r.slot for r in found) == list(range(len(found))) for found in shards.values())
    small = sorted(sum(r.size for r in found) for found in shards.values())[:-1]  # the large group has its own
    assert small[-1] <= 1.3 * small[0]
    assert shard_documents(docs({})).count() == 0


def test_packed_pieces_give_back_every_id(docs, prose):
    odd = {90: None, 91: "", 92: "Don't stop. <|endoftext|> <|ENDOFTEXT|>", 93: "l'été\t½ ΣΑΣ naïve é\n\nİ. Aİ! été,", 94: prose(1, 6000)}
    texts = {i: prose(i, 40) + "." for i in range(60)} | odd
    encode = Tokenizer.from_file(default_tokenizer()).encode
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces, sequences = {}, {}
    for r in pack(docs(texts), length=256).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id] = pieces.get(r.doc_id, 0) + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == {i: len(own) for i, own in ids.items()}
    for number, found in sequences.items():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [at for at, _ in sorted(found)] == [0, *ends[:-1]]
        assert ends[-1] == 256 or number == max(sequences)
    assert pack(docs({})).count() == 0


def test_new_words_are_encoded_together():
    words = WordTokenizer(default_tokenizer())
    texts, calls, encode = ["Ein été, naïve words. Words!", "EIN 7 x7 <|endoftext|> ΣΑΣ İ."], [], words.encode
    words.encode = lambda text: calls.append(text) or encode(text)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.texts(texts)]
    assert got == [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert not {"ein", "été", "words"} & set(calls)


def test_only_lines_on_enough_sites_are_removed(spark):
    rows = [(i, f"own {i}\n  shared   line\n\nrare", f"s{i}") for i in range(12)] + [(20, "two sites", "s1"), (21, "two sites", "s2")]
    rows += [(22, None, "s1"), (None, "shared line", "s1"), (23, "shared line", None), (24, "rare", "s0")] + [(25, "often\noften", "s0")] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_widespread_lines(docs, min_sites=12).collect()}
    assert got[3] == ("own 3\n", 2)
    assert (got[20], got[22], got[None], got[23], got[25]) == (
        ("two sites", 0),
        (None, 0),
        ("shared line", 0),
        ("", 1),
        ("often\noften", 0),
    )
    assert remove_widespread_lines(docs.limit(0)).count() == 0


def test_passages_on_few_sites_are_removed_and_lines_of_copies_stay(spark, prose):
    own = lambda i: [prose(100 * i + k, 9) for k in range(8)]
    passage, copied = [prose(k, 12) for k in range(3)], own(90)
    texts = {i: own(i) for i in range(1, 41)}
    rows = [(i, [*text[:4], *passage, *text[4:]] if i <= 12 else text, i % 5 if i <= 12 else i % 20) for i, text in texts.items()]
    rows += [(50 + i, [*copied[:i], "edited", *copied[i + 1 :]], i) for i in range(6)]  # near copies on six sites
    rows += [(60 + i, [*own(60 + i), "Yes."], i) for i in range(6)]  # short lines recur by chance
    rows += [(70 + i, [*own(70 + i), "a saying that two sites quote"], i) for i in range(2)]
    docs = spark.createDataFrame([(i, "\n".join(t), f"s{s}") for i, t, s in rows], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in remove_widespread_lines(docs).collect()}
    assert got == {i: "\n".join(texts[i] if i <= 12 else t) for i, t, _ in rows}


def test_documents_with_one_id_lose_only_their_own_lines(spark):
    shared = "a notice on every site"
    rows = [(i, f"own {i}\n{shared}", f"s{i}") for i in range(12)]
    rows += [(50, f"{shared}\nfirst text", "s1"), (50, f"second text\n{shared}", "s2"), (50, f"second text\n{shared}", "s3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = remove_widespread_lines(docs).filter("doc_id = 50").select("text", "n_removed").collect()
    assert sorted(map(tuple, got)) == [("first text", 1), ("second text", 1), ("second text", 1)]
