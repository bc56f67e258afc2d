"""A plain-Python model of the payload rules, used as a brute-force check.

It parses each payload with the standard ``json`` module, one row at a time,
and states the decode, acceptance and fill-in rules directly.
"""

from __future__ import annotations

import json
import math

FIELDS = [
    ("id_persona", "int"), ("demo_id", "text"), ("topic_destino", "text"), ("zona", "text"),
    ("nombre", "text"), ("apellido", "text"), ("edad", "int"), ("genero", "text"),
    ("ciudad", "text"), ("estado", "text"), ("ocupacion", "text"), ("nivel_estudios", "text"),
    ("ingreso_mensual", "double"), ("antiguedad_anos", "int"), ("activo", "bool"),
    ("fecha_registro", "text"),
]
KIND = dict(FIELDS)
WS = " \t\r\n"


class Const:
    def __init__(self, name):
        self.name = name


class Open(Exception):
    """The rules leave this payload's decoded values open."""


def _pairs(pairs):
    return dict(pairs)  # last value of a repeated key wins


def strict_parse(raw: bytes | None):
    """Return the object, or None when the payload is not one standard JSON object."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.strip(WS)
    dec = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=Const, strict=True)
    try:
        obj, end = dec.raw_decode(text)
    except (json.JSONDecodeError, ValueError):
        return None
    if end != len(text) or not isinstance(obj, dict):
        return None
    if not _constants_ok(obj, top=True):
        return None
    return obj


def _constants_ok(v, top=False, key=None):
    if isinstance(v, Const):
        return top is False and key == "ingreso_mensual" and v.name == "NaN"
    if isinstance(v, dict):
        return all(_constants_ok(x, top=False, key=(k if top else None)) for k, x in v.items())
    if isinstance(v, list):
        return all(_constants_ok(x) for x in v)
    return True


def typed(kind, v):
    """Typed value or None (wrong type)."""
    if v is None:
        return None
    if isinstance(v, Const):
        return float("nan") if kind == "double" else None
    if kind == "int":
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v
        return None
    if kind == "double":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return json.dumps(v)
    return None


def fits(kind, v):
    return v is None or typed(kind, v) is not None


def accepted(raw):
    obj = strict_parse(raw)
    if obj is None:
        return False
    return all(fits(KIND[k], obj[k]) for k in KIND if k in obj)


def decode(raw):
    """Permissive decode: dict of 16 values; raises Open where values are open."""
    if raw is None:
        return {k: None for k in KIND}
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        raise Open
    obj = strict_parse(raw)
    if obj is None:
        # Single quotes or text after the object leave values open.
        if text.strip(WS).startswith("{") and ("'" in text or _has_trailing(text)):
            raise Open
        return {k: None for k in KIND}
    return {k: typed(KIND[k], obj.get(k)) for k in KIND}


def _has_trailing(text):
    try:
        _, end = json.JSONDecoder().raw_decode(text.strip(WS))
        return end != len(text.strip(WS))
    except ValueError:
        return False


def fill(raw, topic, run_id):
    obj = strict_parse(raw)
    out = {}
    for k, kind in FIELDS:
        if k in obj:
            out[k] = typed(kind, obj[k])
        elif k == "demo_id":
            out[k] = run_id
        elif k in ("topic_destino", "zona"):
            out[k] = topic
        elif kind == "int":
            out[k] = 0
        elif kind == "double":
            out[k] = 0.0
        elif kind == "bool":
            out[k] = False
        else:
            out[k] = ""
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
