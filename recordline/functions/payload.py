"""Column expressions that read a JSON record payload.

A payload is parsed once with ``from_json`` into a struct holding one
``VARIANT`` per known record key plus a corrupt-record column.  The variant
keeps the JSON type of each value exactly (string, integer, decimal, double,
boolean, null), so type rules are checked on the JVM without a Python UDF:

* a key that is absent is a SQL NULL variant, an explicit JSON ``null`` is a
  variant null (kind ``VOID``);
* a key given twice keeps its last value;
* unknown keys are ignored;
* anything that is not one JSON object in standard syntax sets the corrupt
  column (single quotes are refused, as are unescaped control characters,
  truncation, arrays and bare literals).

Jackson stops after the first object, so text after it is caught by parsing
the payload again as the first element of an array that ends in a hash of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordline.schema import FIELDS_BY_NAME, RECORD_FIELDS, Field

CORRUPT = "_corrupt"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType(), True) for f in RECORD_FIELDS]
    + [T.StructField(CORRUPT, T.StringType(), True)]
)

PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def payload_text(value: Column) -> Column:
    """Payload bytes as text (bytes are copied, not validated)."""
    return value.cast("string")


def payload_schema(fields: tuple[str, ...] | None = None) -> T.StructType:
    """Variant struct for the named record keys (all 16 by default) plus the corrupt column."""
    if fields is None:
        return PAYLOAD_SCHEMA
    keep = [f for f in RECORD_FIELDS if f.name in fields]
    return T.StructType(
        [T.StructField(f.name, T.VariantType(), True) for f in keep] + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def parse_payload(value: Column, fields: tuple[str, ...] | None = None) -> Column:
    """Parse payload bytes into a struct of variants; only ``fields`` are kept when given.

    Syntax errors set the corrupt column whatever keys are kept, so a narrow
    parse decides well-formedness exactly as the full one does.  Numbers in
    text fields are quoted first, since parsing them would turn 5.10 into 5.1.
    """
    text = payload_text(value)
    names = [f.name for f in RECORD_FIELDS if f.kind == "text" and (fields is None or f.name in fields)]
    if names:
        # Looks for a number after a quote first and for the key last, as few keys are followed by a number.
        key = rf'"(?=\s*+:\s*+[-0-9])(?<="(?:{"|".join(names)})")'
        text = F.regexp_replace(text, rf"{key}(\s*+:\s*+)({JSON_NUMBER})(?=\s*[,}}])", '"$1"$2"')
    return F.from_json(text, payload_schema(fields), PARSE_OPTIONS)


def is_object(parsed: Column) -> Column:
    """The payload starts with one well-formed JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def nothing_after_object(value: Column) -> Column:
    """Only white space follows the first JSON value.

    The bare ``NaN`` token is legal only as the income value, so only there
    is it swapped for a number before the check; anywhere else it fails.
    """
    text = F.regexp_replace(payload_text(value), r'"ingreso_mensual"\s*:\s*NaN', '"ingreso_mensual":0')
    mark = F.md5(value)  # only text that leaves the array open lets this value come back as the second
    pair = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    return F.coalesce(F.get_json_object(pair, "$[1]") == mark, F.lit(False))


def well_formed(value: Column, parsed: Column) -> Column:
    """Valid UTF-8 holding exactly one JSON object in standard syntax."""
    return (
        value.isNotNull()
        & F.coalesce(F.is_valid_utf8(payload_text(value)), F.lit(False))
        & is_object(parsed)
        & nothing_after_object(value)
    )


def json_kind(v: Column) -> Column:
    """JSON type of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def kinds_of(parsed: Column, fields: tuple[str, ...] | None = None) -> Column:
    """A struct holding the JSON type of each kept key, so it is derived once per row."""
    names = [f.name for f in RECORD_FIELDS if fields is None or f.name in fields]
    return F.struct(*[json_kind(parsed[n]).alias(n) for n in names])


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def typed_value(v: Column, field: Field, kind: Column | None = None) -> Column:
    """The value as its record type; NULL when absent, JSON null or mistyped.

    Integers must be whole JSON numbers in the signed 32-bit range; the income
    takes any JSON number (integers widen, ``NaN`` stays NaN) but not text;
    the flag takes only true or false; text fields take strings, and numbers
    as their JSON text.  ``kind`` is the value's JSON type when already known.
    """
    kind = json_kind(v) if kind is None else kind
    if field.kind == "int":
        return F.when(kind == "BIGINT", F.try_variant_get(v, "$", "int"))
    if field.kind == "double":
        return F.when(_is_number(kind), F.try_variant_get(v, "$", "double"))
    if field.kind == "bool":
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).when(_is_number(kind), F.to_json(v))


def fits(v: Column, field: Field, kind: Column | None = None) -> Column:
    """A present, non-null value has the JSON type its field requires."""
    kind = json_kind(v) if kind is None else kind
    return v.isNull() | (kind == "VOID") | typed_value(v, field, kind).isNotNull()


def present(v: Column) -> Column:
    """The key occurs in the payload (with any value, null included)."""
    return v.isNotNull()


def is_json_null(v: Column, kind: Column | None = None) -> Column:
    kind = json_kind(v) if kind is None else kind
    return v.isNotNull() & (kind == "VOID")


def field_value(parsed: Column, name: str, kinds: Column | None = None) -> Column:
    """Typed value of one record field from a parsed payload."""
    return typed_value(parsed[name], FIELDS_BY_NAME[name], None if kinds is None else kinds[name])


def all_fields_fit(parsed: Column, kinds: Column | None = None) -> Column:
    cond = F.lit(True)
    for f in RECORD_FIELDS:
        cond = cond & fits(parsed[f.name], f, None if kinds is None else kinds[f.name])
    return cond


def record_json(names: list[str], double_names: list[str]) -> Column:
    """The named columns as one compact JSON object, nulls kept as null.

    A NaN double is written as the bare token ``NaN`` (the JSON generator
    would quote it), so that readers parse it back as a number.
    """
    text = F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})
    for d in double_names:
        text = F.when(F.isnan(d), F.replace(text, F.lit(f'"{d}":"NaN"'), F.lit(f'"{d}":NaN'))).otherwise(text)
    return text
