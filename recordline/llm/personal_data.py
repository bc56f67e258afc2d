"""Find personal data in documents: strict formats, and disguised ones by a trained judge.

Four strict formats (mail address, network address, payment card, phone) are
always marked.  Generous generators then propose overlapping candidates in
looser notations; boosted trees judge each by its format and the words around
it, and only candidates above their kind's calibrated threshold are added.
The trees are trained on examples built from notations, not on real people.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordline.llm import spans as sp
from recordline.llm.boosting import Trees, fit_trees

KINDS = ("email", "ip", "card", "phone")
COUNTS = tuple(f"n_{kind}" for kind in KINDS)
#: Least calibrated probability at which a candidate of each kind is marked.
THRESHOLDS = {"email": 0.8, "ip": 0.9, "card": 0.9, "phone": 0.9}
EXAMPLES = 24_000
CONTEXT = 28  # characters looked at before and after a candidate

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
DIGITS = re.compile(r"[0-9]++")
NOT_DIGITS = re.compile(r"[^0-9]++")

#: Candidate generators; they overlap on purpose.
LOOSE_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?(?:[\[({<]at[\])}>]|@) ?[\w-]++(?: ?(?:\.|[\[({<]dot[\])}>]) ?[\w-]++)+", re.IGNORECASE
)
LOOSE_NUMBER = re.compile(r"[0-9]++(?:[ ().,/_-]{1,3}[0-9]++)*+")
#: The digits next to a number, and what parts them from it.
DIGITS_BEFORE = re.compile(r"([0-9]{1,6})([ ().,/_+-]{1,3})$")
DIGITS_AFTER = re.compile(r"([ ().,/_+-]{1,3})([0-9]{1,6})")
JUDGED = 10_000  # candidates judged at once

#: Words near personal data, and words near numbers that are none.
NEAR = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
}
ELSEWHERE = ("order", "invoice", "isbn", "version", "price", "page", "date", "total", "no.", "id")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[sp.Span]:
    """The strict formats, leftmost and non-overlapping per kind, by kind and then by start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", at + 1)
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in DIGIT_RUN.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _number_runs(text: str, groups: list[tuple[int, int]]) -> Iterator[sp.Span]:
    """Every run of adjacent digit groups that has the digits of a card or phone, or the four parts of an address."""
    for first, (start, _) in enumerate(groups):
        opened = start - (text[start - 1 : start] == "(")
        opened -= text[opened - 1 : opened] == "+"
        digits = ""
        for last in range(first, len(groups)):
            begin, end = groups[last]
            if len(digits) + end - begin > 19:
                break
            digits += text[begin:end]
            if last - first == 3 and all(b - a <= 3 and int(text[a:b]) <= 255 for a, b in groups[first : last + 1]):
                yield "ip", start, end
            if len(digits) >= 13 and luhn(digits):
                yield "card", start, end
            if 9 <= len(digits) <= 15:
                yield "phone", opened, end


def candidates(text: str, base: Iterable[sp.Span] = ()) -> Iterator[sp.Span]:
    """Everything outside ``base`` that may be personal data in a looser notation.

    Numbers that stand side by side look like one, so all runs of their digit
    groups are proposed, also where they overlap.
    """
    covered = bytearray(len(text))
    for _, start, end in base:
        covered[start:end] = b"\1" * (end - start)
    if "@" in text or "at" in text and any(mark in text.lower() for mark in ("[at]", "(at)", "{at}", "<at>")):
        for m in LOOSE_EMAIL.finditer(text):
            if 1 not in covered[m.start() : m.end()]:
                yield "email", *m.span()
    for m in LOOSE_NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            groups = [g.span() for g in DIGITS.finditer(text, *m.span())]
            for free, run in groupby(groups, lambda g: 1 not in covered[g[0] : g[1]]):
                if free:
                    yield from _number_runs(text, list(run))


def features(text: str, span: sp.Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    kind, start, end = span
    body, before = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    around = before + " " + text[end : end + CONTEXT].lower()
    digits = NOT_DIGIT.sub("", body)
    groups = [len(g) for g in DIGITS.findall(body)] or [0]
    joints = set(NOT_DIGIT.findall(body))
    octets = len(groups) == 4 and max(groups) <= 3 and all(int(g) <= 255 for g in DIGITS.findall(body))
    inside = NOT_DIGITS.findall(body.lstrip("+("))
    left, joint_left = m.groups() if (m := DIGITS_BEFORE.search(text[max(0, start - 9) : start])) else ("", "")
    joint_right, right = m.groups() if (m := DIGITS_AFTER.match(text, end)) else ("", "")
    return [
        KINDS.index(kind),
        len(body),
        len(digits),
        len(groups),
        max(groups),
        min(groups),
        groups[0],
        groups[-1],
        len(joints),
        body.startswith(("(", "0", "+")),
        "." in joints,
        "/" in joints or "," in joints,
        bool(digits) and luhn(digits),
        octets,
        "at" in body.lower() or "@" in body,
        sum(word in around for word in NEAR[kind]),
        sum(word in around for word in ELSEWHERE),
        before[-1:].isalnum() or text[end : end + 1].isalnum(),
        len(left),
        len(right),
        joint_left in inside,
        joint_right in inside,
        max(map(len, inside), default=0),
        groups[1] if len(groups) > 1 else 0,
        groups[-2] if len(groups) > 1 else 0,
    ]


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(n))


def _card(rng: random.Random, valid: bool) -> str:
    stem = rng.choice("3456") + _digits(rng, 14)
    return next(stem + d for d in "0123456789" if luhn(stem + d) == valid)


def _notation(rng: random.Random, kind: str, real: bool) -> str:
    """A made-up number: personal data of the kind, or a number of another use that resembles it."""
    if kind == "ip":
        top = 255 if real else 999
        return rng.choice([". ", " . "] if real else [" ", "-", ", "]).join(str(rng.randint(1, top)) for _ in range(4))
    if kind == "card":
        number, joint = _card(rng, real), rng.choice(".-/ _" if real else "./, ")
        return joint.join(number[k : k + 4] for k in range(0, 16, 4)) if rng.random() < 0.7 else number
    if real:
        area, rest = _digits(rng, 3), f"{_digits(rng, 3)}{rng.choice('-. ')}{_digits(rng, 4)}"
        return rng.choice(
            [f"({area}) {rest}", f"{area}{rng.choice('-. ')}{rest}", f"0{area}/{_digits(rng, 7)}", f"0{area} {rest}", f"+1 ({area}) {rest}"]
        )
    return rng.choice(
        [
            f"20{_digits(rng, 2)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02} {rng.randint(0, 23):02}",
            f"{rng.randint(1, 9)},{_digits(rng, 3)},{_digits(rng, 3)}.{_digits(rng, 2)}",
            _digits(rng, rng.randint(9, 15)),
            f"978-{_digits(rng, 1)}-{_digits(rng, 4)}-{_digits(rng, 4)}-{_digits(rng, 1)}",
            " ".join(_digits(rng, rng.randint(1, 3)) for _ in range(rng.randint(6, 12))),
        ]
    )


def examples(n: int = EXAMPLES, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of made-up candidates: disguised personal data, and numbers of other uses.

    Some numbers stand in lists; runs that cut or join the listed numbers are examples of no personal data.
    """
    rng = random.Random(seed)
    rows, labels = [], []

    def words(k: int) -> str:
        return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(k))

    while len(rows) < n:
        kind, real = rng.choice(KINDS), rng.random() < 0.5
        cue = rng.choice(NEAR[kind] if real else ELSEWHERE) + " " if rng.random() < 0.7 else ""
        text = f"{words(3)} {cue}"
        if kind == "email":
            name, host = words(1), words(1)
            at, dot = rng.choice([("[at]", "[dot]"), (" (at) ", " (dot) "), (" [at] ", "."), ("(at)", ".")])
            body = f"{name}{at}{host}{dot}com" if real else f"{name} @ {rng.randint(1, 99)} . {rng.randint(1, 99)}"
            chosen = {(kind, len(text), len(text) + len(body)): real}
            text += body
        else:
            true, between = set(), rng.choice([" ", ", ", " / ", " - "])
            for k in range(rng.choice([1, 1, 2, 3])):
                text += between if k else ""
                own = kind if not k or rng.random() < 0.7 else rng.choice(KINDS[1:])
                body = _notation(rng, own, real)
                true |= {(own, len(text), len(text) + len(body))} if real else set()
                text += body
            proposed = list(candidates(text))
            others = [c for c in proposed if c not in true]
            chosen = dict.fromkeys(rng.sample(others, min(2, len(others))), False) | dict.fromkeys(true, True)
        text += f" {words(2)}"
        rows += [features(text, span) for span in chosen]
        labels += chosen.values()
    return np.array(rows[:n], float), np.array(labels[:n])


@cache
def judge() -> Trees:
    """The trained trees; the same in every process, since the examples are seeded."""
    return fit_trees(*examples())


def added_spans(text: str, base: list[sp.Span], trees: Trees) -> list[sp.Span]:
    """Candidates that the trees accept and no strict span covers, the likeliest first where two overlap."""
    likely: list[tuple[float, sp.Span]] = []
    proposed = candidates(text, base)
    while some := list(islice(proposed, JUDGED)):
        chances = trees.probability(np.array([features(text, c) for c in some], float)).tolist()
        likely += [(-chance, span) for chance, span in zip(chances, some, strict=True) if chance >= THRESHOLDS[span[0]]]
    taken: list[sp.Span] = []
    covered = bytearray(len(text) if likely else 0)
    for _, (kind, start, end) in sorted(likely, key=lambda x: (x[0], x[1][1], x[1])):
        if 1 not in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            taken.append((kind, start, end))
    return taken


def _scan(trees: Trees):
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            base = base_spans(text)
            found = sorted(base + added_spans(text, base, trees), key=lambda s: (KINDS.index(s[0]), s[1]))
            counts = {f"n_{kind}": sum(s[0] == kind for s in base) for kind in KINDS}
            rows.append(counts | {"base_sha256": sp.digest(base), "spans": sp.joined(found)})
        return pa.array(rows, sp.span_type(COUNTS))

    return run


def find_personal_data(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """Spans of personal data in every document.

    Reads ``doc_id`` and ``text`` (null text: empty).  Returns ``doc_id``, a
    count per kind and ``base_sha256`` for the strict formats, and ``spans``
    with the added ones too: ``kind:start:end`` in code points, end exclusive,
    by kind and then by start.  One row per input row; no rows give no rows.
    """
    udf = F.arrow_udf(_scan(trees or judge()), sp.ddl(COUNTS))
    return docs.select("doc_id", udf(F.col("text")).alias("found")).select("doc_id", "found.*")
