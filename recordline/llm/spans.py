"""Helpers for operators that mark spans of a text: ordering, digests, code points."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa

Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def span_type(counts: Iterable[str]) -> pa.StructType:
    """Fields of a result: one count per kind, the digest of the base spans and all spans."""
    return pa.struct([(c, pa.int64()) for c in counts] + [("base_sha256", pa.string()), ("spans", pa.string())])


def ddl(counts: Iterable[str]) -> str:
    return "struct<" + ",".join(f"{c}:bigint" for c in counts) + ",base_sha256:string,spans:string>"
