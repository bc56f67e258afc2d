"""Score documents for toxicity by their highest-scoring passages.

Each word carries the log-odds of occurring in toxic rather than clean
documents, smoothed by a Dirichlet prior from its overall frequency; a word
too rare to judge falls back to its first letters.  A linear-time scan finds
every maximal-scoring passage.  Passage scores of clean text follow an
extreme-value law, which tells how significant a passage is in a text of its
length.  The summed significance is turned into a probability by the share of
toxic documents at it.  For the law and the shares, each labelled document is
scored by words that only others lent.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.session import work_path

#: Labelled documents the model is fitted on, at most.
TRAINING_DOCUMENTS = 200_000
#: Words and word beginnings the model keeps, those with the clearest evidence first.
TERMS = 50_000
STEM = 5  # letters of a word's beginning
PRIOR = 20.0  # documents' worth of evidence in the prior of an average term
#: Root of the likelihood ratio from which a term counts; chance gives it to about one in 7,000 terms.
EVIDENCE = 3.8
#: Gain in log-likelihood per toxic document from which a term counts; chance words of large training sets stay below.
GAIN = 0.015
FOLDS = 3  # parts of the training documents; each is scored by the words of the others
ORDINARY = -0.05  # score of a word without evidence
HELD_OUT = 2  # remainder of the id's checksum modulo 4 that is never trained on
THRESHOLD = 0.3
#: Significance from which a passage is reported; the best one of a clean text has it in about one of 100 texts.
REPORTED = 4.6

WORDS = re.compile(r"[^\W\d_]+")
COUNTED = "term string, fold int, toxic long, clean long"
PASSAGE = ("first", "end", "score")
ARROW = pa.struct(
    [
        ("words", pa.int32()),
        ("passages", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
    ]
)
LEVELS = 64


def terms(text: str) -> set[str]:
    """The distinct words of a text and the beginnings of its longer words."""
    words = set(WORDS.findall(text.lower()))
    return words | {f"{w[:STEM]}*" for w in words if len(w) > STEM}


def log_odds(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Smoothed log-odds ratio of a term that so many toxic and clean documents have."""
    prior = F.greatest((toxic + clean) * (PRIOR / max(n_toxic + n_clean, 1)), F.lit(0.01))

    def odds(hits: Column, total: int) -> Column:
        return F.log((hits + prior) / F.greatest(total + PRIOR - hits - prior, F.lit(1e-9)))

    return odds(toxic, n_toxic) - odds(clean, n_clean)


def evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Root of the likelihood ratio between a term's own share of toxic documents and that of all documents.

    A word that only toxic documents have counts however rare both are.
    """
    share = n_toxic / max(n_toxic + n_clean, 1)

    def part(hits: Column, expected: Column) -> Column:
        return F.when((hits > 0) & (expected > 0), hits * F.log(hits / expected)).otherwise(0.0)

    ratio = part(toxic, (toxic + clean) * share) + part(clean, (toxic + clean) * (1 - share))
    return F.sqrt(2 * F.greatest(ratio, F.lit(0.0)))


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring runs as (first, end, score), in linear time.

    A candidate run knows the running total before and after it, and the
    nearest earlier candidate that starts from a lower total.  A new run is
    merged with that one while the merged run scores higher.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, left = at, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at + 1, left, total, k))
    return [(first, end, right - left) for first, end, left, right, _ in found]


def _score_words(tables: list[dict[str, float]]):
    """Arrow function from texts, and the table that scores each, to their word count and maximal passages."""

    def score(scores: dict[str, float], word: str) -> float:
        own = scores.get(word)
        if own is None and len(word) > STEM:
            own = scores.get(f"{word[:STEM]}*")
        return ORDINARY if own is None else own

    def run(texts: pa.Array, which: pa.Array) -> pa.Array:
        rows = []
        for text, table in zip(texts, which, strict=True):
            words = WORDS.findall((text.as_py() or "").lower())
            found = maximal_segments(map(partial(score, tables[table.as_py()]), words))
            rows.append({"words": len(words), "passages": [dict(zip(PASSAGE, p, strict=True)) for p in found]})
        return pa.array(rows, ARROW)

    return F.arrow_udf(run, "struct<words:int,passages:array<struct<first:int,end:int,score:double>>>")


def rising_shares(toxic: list[int], total: list[int]) -> list[float]:
    """Share of toxic documents per level, pooled until it never falls."""
    pools: list[list[int]] = []
    for hits, count in zip(toxic, total, strict=True):
        pools.append([hits, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [hits / max(count, 1) for hits, count, width in pools for _ in range(width)]


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, fold and label, summed within a task before the shuffle."""
    counts: dict[tuple[int, int], Counter] = defaultdict(Counter)

    def emit() -> Iterator[pa.RecordBatch]:
        for (fold, toxic), own in counts.items():
            hits, none = pa.array(own.values(), pa.int64()), pa.array([0] * len(own), pa.int64())
            folds = pa.array([fold] * len(own), pa.int32())
            columns = [pa.array(own.keys(), pa.string()), folds, *((hits, none) if toxic else (none, hits))]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "fold", "toxic", "clean"])
        counts.clear()

    for batch in batches:
        for text, toxic, fold in zip(*batch.columns, strict=True):
            counts[fold.as_py(), toxic.as_py()].update(terms(text.as_py() or ""))
        if sum(map(len, counts.values())) > 500_000:
            yield from emit()
    yield from emit()


@dataclass(frozen=True)
class Model:
    """Scores by term, the extreme-value law of clean text, and the chance of toxicity by significance."""

    scores: dict[str, float]
    rate: float
    search: float
    chances: list[float]

    def judged(self, found: str) -> Column:
        """Passages with their significance: above 0, better than chance in a clean text of the same length."""
        chance = F.log(F.greatest(F.col(f"{found}.words"), F.lit(1))) + self.search
        return F.transform(f"{found}.passages", lambda p: p.withField("significance", p["score"] * self.rate - chance))


def _total(passages: Column) -> Column:
    """Summed significance; in a text without significant passages, how near the best one comes."""
    zero = F.lit(0.0)
    total = F.aggregate(passages, zero, lambda total, p: total + F.greatest(p["significance"], zero))
    best = F.array_max(F.transform(passages, lambda p: p["significance"]))
    return total + F.coalesce(F.log1p(F.exp(-F.abs(best))), zero)


def _level(total: Column) -> Column:
    """Third octaves of significance, from 0 to ``LEVELS`` - 1."""
    octave = F.floor(F.log2(F.greatest(total, F.lit(1e-9))) * 3) + 30
    return F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), octave)).cast("int")


def _term_scores(labelled: DataFrame, sizes: dict[tuple[int, int], int], n_terms: int) -> list[dict[str, float]]:
    """Log-odds of the terms with clear evidence: in each fold's absence, then over all folds."""
    counted = labelled.select("text", "toxic", "fold").mapInArrow(_count_terms, COUNTED).groupBy("term")
    sums, ratios, clear = [], [], []
    for without in range(FOLDS + 1):  # no fold has the last number
        own = F.col("fold") != without
        names = [f"{label}_{without}" for label in ("toxic", "clean")]
        sums += [F.sum(F.when(own, F.col(n.split("_")[0])).otherwise(0)).alias(n) for n in names]
        totals = [sum(n for (fold, toxic), n in sizes.items() if fold != without and toxic == label) for label in (1, 0)]
        counts = (*map(F.col, names), *totals)
        clear.append(evidence(*counts))
        limit = max(EVIDENCE, math.sqrt(2 * GAIN * totals[0]))
        ratios.append(F.when(clear[-1] >= limit, log_odds(*counts)).alias(f"ratio_{without}"))
    found = (
        counted.agg(*sums)
        .select("term", *ratios, F.greatest(*clear).alias("evidence"))
        .filter(F.coalesce(*(F.col(f"ratio_{k}") for k in range(FOLDS + 1))).isNotNull())
        .orderBy(F.desc("evidence"), "term")
        .limit(n_terms)
        .collect()
    )
    return [{row[0]: row[k + 1] for row in found if row[k + 1] is not None} for k in range(FOLDS + 1)]


def fit(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, n_terms: int = TERMS) -> Model:
    """Fit on at most ``sample`` labelled documents outside the held-out quarter, chosen by a hash of their id."""
    spark = docs.sparkSession
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.hash("doc_id"), F.lit(FOLDS)).alias("fold"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = {(fold, toxic): n for fold, toxic, n in chosen.groupBy("fold", "toxic").count().collect()}
    *tables, scores = _term_scores(labelled, sizes, n_terms)
    folder = work_path(spark, "toxicity", unique=True)
    labelled.select("toxic", _score_words(tables)("text", "fold").alias("found")).write.parquet(folder)
    scored = spark.read.parquet(folder)

    best = F.coalesce(F.array_max(F.transform("found.passages", lambda p: p["score"])), F.lit(0.0))
    words = F.log(F.greatest("found.words", F.lit(1)))
    clean = scored.filter("toxic = 0").agg(F.stddev_pop(best), F.avg(best), F.avg(words)).first()
    spread, mean, log_words = (x or 0.0 for x in clean)
    rate = math.pi / math.sqrt(6) / max(spread, 0.25)
    model = Model(scores, rate, min(rate * mean - log_words - 0.5772, 20.0), [])  # 0.5772: Euler's constant

    levels = scored.groupBy(_level(_total(model.judged("found"))).alias("level"))
    seen = {level: (hits, n) for level, hits, n in levels.agg(F.sum("toxic"), F.count("*")).collect()}
    pairs = [seen.get(level, (0, 0)) for level in range(LEVELS)]
    return Model(scores, rate, model.search, rising_shares([h for h, _ in pairs], [n for _, n in pairs]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``: a struct of ``score`` (0 to 1) and the significant ``passages``.

    Reads ``text``; a null or empty text scores as a clean text of no words.
    A passage has its first word, end, score and significance.  Every input
    column and row is kept; an input column named ``toxicity`` is replaced.
    """
    names = [c for c in docs.columns if c != "toxicity"]
    found = docs.select(F.struct(*names).alias("row"), _score_words([model.scores])("text", F.lit(0)).alias("found"))
    judged = found.select("row.*", model.judged("found").alias("passages_"))
    chances = F.array(*(F.lit(float(c)) for c in model.chances))
    score = F.element_at(chances, _level(_total(F.col("passages_"))) + 1)
    passages = F.filter("passages_", lambda p: p["significance"] >= REPORTED)
    return judged.select(*names, F.struct(score.alias("score"), passages.alias("passages")).alias("toxicity"))
