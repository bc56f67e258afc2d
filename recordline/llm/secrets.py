"""Find credentials in documents with one deterministic automaton for all rules.

All rules are compiled together into one minimal automaton (see
``automaton``), which reads each text once, byte by byte.  Where a rule first
accepts, the rule's reversed automaton walks back to the match's start and its
anchored automaton runs on to the longest end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordline.llm import spans as sp
from recordline.llm.automaton import Automaton, Pattern, compile_patterns, reverse, shortest_end


@dataclass(frozen=True)
class Rule:
    """``value``: fewest bytes from the first accepted byte to the end; shorter matches are dropped."""

    kind: str
    pattern: str
    value: int = 1
    ignore_case: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        value=6,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", value=16),
    Rule("hex", r"[0-9a-f]{6,}", value=24 - 6 + 1),  # long enough to be rare in prose, short for few states
)
#: Published token formats of code hosts, chat and payment services, signed web tokens and key files.
MORE_RULES = (
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", value=36),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", value=10),
    Rule("payment", r"(sk|rk)_(live|test)_[A-Za-z0-9]+", value=16),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", value=8),
    Rule("key_file", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
COUNTS = tuple(f"n_{rule.kind}" for rule in BASE_RULES)


class Scanner:
    """All rules in one automaton, and per rule the two that find a match's borders."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        trees = [Pattern(rule.pattern, rule.ignore_case).tree for rule in rules]
        self.all = compile_patterns([shortest_end(tree) for tree in trees], search=True)
        self.forward = [compile_patterns([tree], search=False) for tree in trees]
        self.backward = [compile_patterns([reverse(tree)], search=False) for tree in trees]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(rule, start, end) in bytes: leftmost, longest, non-overlapping per rule."""
        rows, accepting, ends = self.all.rows, self.all.accepting, self.all.ends
        state, found = self.all.start, []
        resume = [0] * len(self.rules)
        for at, kind in enumerate(data.translate(self.all.classes)):
            state = rows[state][kind]
            if state >= accepting:
                for rule in ends[state]:
                    if at >= resume[rule]:
                        start = _farthest(self.backward[rule], data, at, resume[rule] - 1, -1)
                        if start is None:
                            continue
                        end = _farthest(self.forward[rule], data, start, len(data), 1) + 1
                        resume[rule] = end
                        if end - at >= self.rules[rule].value:
                            found.append((rule, start, end))
        return found


def _farthest(automaton: Automaton, data: bytes, at: int, stop: int, step: int) -> int | None:
    """The last position, going from ``at`` towards ``stop``, at which the automaton accepts."""
    state, last = automaton.start, None
    for here in range(at, stop, step):
        state = automaton.rows[state][automaton.classes[data[here]]]
        if state >= automaton.accepting:
            last = here
        elif state == automaton.dead:
            break
    return last


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[sp.Span]:
    """Spans in code points, by start and then by the rules' order."""
    data = text.encode("utf-8", "surrogatepass")
    found = scanner(rules).scan(data)
    if len(data) != len(text):
        found = [(r, len(data[:s].decode("utf-8", "replace")), len(data[:e].decode("utf-8", "replace"))) for r, s, e in found]
    return [(rules[r].kind, s, e) for r, s, e in sorted(found, key=lambda x: (x[1], x[0]))]


def _scan(rules: tuple[Rule, ...]):
    base = [rule.kind for rule in rules if rule in BASE_RULES]

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = find_spans(text.as_py() or "", rules)
            own = [span for span in found if span[0] in base]
            counts = {f"n_{rule.kind}": sum(s[0] == rule.kind for s in own) for rule in BASE_RULES}
            rows.append(counts | {"base_sha256": sp.digest(own), "spans": sp.joined(found)})
        return pa.array(rows, sp.span_type(COUNTS))

    return run


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of credentials in every document.

    Reads ``doc_id`` and ``text`` (null text: empty).  Returns ``doc_id``, a
    count per base rule, ``base_sha256`` over the base rules' spans and
    ``spans``, all as ``kind:start:end`` in code points with an exclusive end,
    ordered by start.  One row per input row; no rows give no rows.
    """
    udf = F.arrow_udf(_scan(rules), sp.ddl(COUNTS))
    return docs.select("doc_id", udf(F.col("text")).alias("found")).select("doc_id", "found.*")
