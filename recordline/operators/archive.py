"""Reading earlier archive files back, and reconciling them.

Archive files arrive as physical lines (file name, line number, text).
JSON Lines files hold one object per line.  CSV files may hold a quoted
value that spans lines, so where a record begins depends on all lines before.
Each line is judged on its own for both cases: whether it ends inside a quoted
value if it begins outside of one, and if it begins inside.  Running counts
over chunks of a file combine these answers, so no file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.functions import payload as P
from recordline.operators import decode as D
from recordline.operators.ranges import DEFAULT_CHUNK, scan
from recordline.schema import FIELD_NAMES, RECORD_FIELDS, ZONE_TOPICS

LINE_KEYS = ("file_name", "line_no")

# A quote opens a quoted value only as a field's first character; inside, two quotes stand for one.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|)'
#: Lines that end inside a quoted value, if they begin outside of one and if they begin inside.
ENDS_INSIDE_FROM_OUTSIDE = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'
ENDS_INSIDE_FROM_INSIDE = rf'\A{_QUOTED}(?:\z|"[^,]*+,(?:{_FIELD},)*+"{_QUOTED}\z)'
_FIELDS = rf',("{_QUOTED}(?:"[^,]*+|\z)|[^",][^,]*+|)'
_VALUE = rf'\A"({_QUOTED})(?:"([^,]*+))?\z'


def _with_ext(lines: DataFrame, ext: str) -> DataFrame:
    return lines.filter(F.col("file_name").endswith(ext))


def json_archive_lines(lines: DataFrame) -> DataFrame:
    """Classify .json archive lines: ``_ok`` and the parsed payload."""
    text = _with_ext(lines, ".json").select(*LINE_KEYS, "line", F.col("line").alias("value"))
    return D.computed(D.with_parsed(text), P.well_formed(F.col("line"), F.col(D.PARSED)).alias("_ok"))


def reload_json_archive(lines: DataFrame) -> DataFrame:
    """Typed records of the .json lines that are exactly one JSON object."""
    j = json_archive_lines(lines).filter(F.col("_ok"))
    return j.select(*LINE_KEYS, *D.decoded_fields(F.col(D.PARSED)))


def json_quarantine(lines: DataFrame) -> DataFrame:
    """The .json lines that are not records, with file name and line number."""
    return json_archive_lines(lines).filter(~F.col("_ok")).select(*LINE_KEYS, "line")


def _with_quote_state(lines: DataFrame, chunk: int) -> DataFrame:
    """Add ``_inside`` (the line begins inside a quoted value) and ``_ends_inside``.

    A line can end the same way however it begins, turn inside into outside
    and back, or leave things as they are.  So the state before a line is that
    after the last line of the first kind, turned by each one of the second
    kind since.  The mark of a line of the first kind carries its number and,
    in the last bit, its state less the turns before it.
    """
    line, quoted = F.col("line"), F.col("line").contains('"')
    opens, stays = quoted & line.rlike(ENDS_INSIDE_FROM_OUTSIDE), ~quoted | line.rlike(ENDS_INSIDE_FROM_INSIDE)
    s = D.computed(lines, opens.alias("_opens"), stays.alias("_stays"))
    s = s.withColumn("_turn", (F.col("_opens") & ~F.col("_stays")).cast("long"))
    s = scan(s, ["file_name"], "line_no", "_turn", "_turns", "sum", False, chunk)
    turns = F.coalesce("_turns", F.lit(0))
    mark = F.col("line_no") * 2 + F.pmod(F.col("_opens").cast("long") + turns, F.lit(2))
    s = s.withColumn("_mark", F.when(F.col("_opens") == F.col("_stays"), mark))
    s = scan(s, ["file_name"], "line_no", "_mark", "_last", "max", False, chunk)
    inside = F.pmod(F.coalesce("_last", F.lit(0)) + turns, F.lit(2)) == 1
    s = s.withColumn("_inside", inside)
    return s.select(*lines.columns, "_inside", F.when(inside, F.col("_stays")).otherwise(F.col("_opens")).alias("_ends_inside"))


def csv_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Assemble CSV records: ``file_name``, ``line_no`` of the first line, ``text``.

    A value that is never closed reaches to the end of its file.
    """
    s = _with_quote_state(_with_ext(lines, ".csv").select(*LINE_KEYS, "line"), chunk)
    whole = ~F.col("_inside") & ~F.col("_ends_inside")
    closed = F.regexp_replace("line", "\r\\z", "")
    single = s.filter(whole).select(*LINE_KEYS, closed.alias("text"))
    # Lines of multi-line records: find each line's record start, then join them in order.
    multi = s.filter(~whole).withColumn("_mark", F.when(~F.col("_inside"), F.col("line_no")))
    multi = multi.withColumn("line", F.when(F.col("_ends_inside"), F.col("line")).otherwise(closed))
    multi = scan(multi, ["file_name"], "line_no", "_mark", "_rec", "max", True, chunk)
    joined = multi.groupBy("file_name", "_rec").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls")
    )
    multi_text = joined.select(
        "file_name",
        F.col("_rec").alias("line_no"),
        F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("text"),
    )
    return single.unionByName(multi_text)


def csv_values(text: Column) -> Column:
    """The field values of one record, quotes resolved."""

    def value(raw: Column) -> Column:
        body, rest = (F.regexp_extract(raw, _VALUE, k) for k in (1, 2))
        return F.when(raw.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)).otherwise(raw)

    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELDS), F.lit(1)), value)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def _csv_value(raw: Column, field) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of one CSV field."""
    if field.kind == "text":
        return F.coalesce(raw, F.lit("")), F.lit(False)
    if field.kind == "bool":
        val = F.when(raw.isin("True", "true"), F.lit(True)).when(raw.isin("False", "false"), F.lit(False))
    else:
        suffixed = raw.rlike(r"[0-9.][dDfF]\s*\z")  # a cast would take "9000d" for a number
        val = F.when(~suffixed, raw.try_cast(field.spark_type))
    empty = raw.isNull() | (raw == "")
    return F.when(~empty, val), ~empty & val.isNull()


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse assembled records, headers left out; ``_ok`` marks exactly 16 fields that all convert.

    ``_fields_ok`` tells whether the record had 16 fields, ``_bad`` lists
    the fields whose text does not convert.
    """
    r = D.computed(records, csv_values(F.col("text")).alias("_p")).filter(F.col("_p") != F.array(*map(F.lit, FIELD_NAMES)))
    cols, flags = [], []
    for i, f in enumerate(RECORD_FIELDS):
        v, b = _csv_value(F.get("_p", F.lit(i)), f)
        cols.append(v.alias(f.name))
        flags.append(F.when(b, F.lit(f.name)))
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return r.select(
        "file_name",
        "line_no",
        "text",
        *cols,
        (F.size("_p") == len(RECORD_FIELDS)).alias("_fields_ok"),
        bad.alias("_bad"),
    ).withColumn("_ok", F.col("_fields_ok") & (F.size("_bad") == 0))


def parsed_csv_archive(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    return parse_csv_records(csv_records(lines, chunk))


def reload_csv_archive(parsed: DataFrame) -> DataFrame:
    """Typed records of parsed CSV archive files; broken records left out."""
    return parsed.filter(F.col("_ok")).select("file_name", "line_no", *FIELD_NAMES)


def csv_quarantine(parsed: DataFrame) -> DataFrame:
    """CSV records that are not 16 convertible fields, with file name and first line number."""
    return parsed.filter(~F.col("_ok")).select("file_name", "line_no", "text")


def archive_quarantine(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every archive line (JSON) or record (CSV) the readers leave out, with the reason.

    Reasons: ``not_a_json_object`` for JSON lines; ``wrong_field_count`` or
    ``unparsable_value`` (with the fields in ``fields``) for CSV records.
    """
    j = json_quarantine(lines).select(
        *LINE_KEYS,
        F.lit("not_a_json_object").alias("reason"),
        F.array().cast("array<string>").alias("fields"),
        F.col("line").alias("text"),
    )
    c = parsed_csv_archive(lines, chunk).filter(~F.col("_ok")).select(
        *LINE_KEYS,
        F.when(~F.col("_fields_ok"), F.lit("wrong_field_count")).otherwise(F.lit("unparsable_value")).alias("reason"),
        F.when(F.col("_fields_ok"), F.col("_bad")).otherwise(F.array().cast("array<string>")).alias("fields"),
        "text",
    )
    return j.unionByName(c)


def all_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records of both formats."""
    return reload_json_archive(lines).unionByName(reload_csv_archive(parsed_csv_archive(lines, chunk)))


def archived_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records of both formats with a non-null id."""
    return all_records(lines, chunk).filter(F.col("id_persona").isNotNull())


def dedupe_archive_replays(records: DataFrame) -> DataFrame:
    """One row per (file, demo_id, id_persona): first line number and number of copies."""
    return records.groupBy("file_name", "demo_id", "id_persona").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )


def first_archived(records: DataFrame) -> DataFrame:
    """The record at the first line of each (file, demo_id, id_persona), as a partial aggregate."""
    rest = [n for n in FIELD_NAMES if n not in ("demo_id", "id_persona")]
    best = F.min(F.struct("line_no", *rest)).alias("_f")
    agg = records.groupBy("file_name", "demo_id", "id_persona").agg(best)
    return agg.select(
        "file_name",
        F.col("_f.line_no").alias("first_line_no"),
        *[F.col(n) if n in ("demo_id", "id_persona") else F.col(f"_f.{n}").alias(n) for n in FIELD_NAMES],
    )


def archive_format_agreement(records: DataFrame, file_names: DataFrame) -> DataFrame:
    """(stem, demo_id, id_persona) present in only one of a stem's JSON and CSV files.

    ``file_names`` lists every archive file (with or without valid records);
    stems with a single file give no rows.
    """
    stem = F.regexp_replace("file_name", r"\.(json|csv)$", "").alias("stem")
    is_json = F.col("file_name").endswith(".json")
    paired = (
        file_names.filter(is_json | F.col("file_name").endswith(".csv"))
        .groupBy(stem)
        .agg(F.max(is_json).alias("_hj"), F.min(is_json).alias("_hc"))
        .filter(F.col("_hj") & ~F.col("_hc"))
        .select("stem")
    )
    r = records.select(stem, is_json.alias("_j"), "demo_id", "id_persona")
    per = r.groupBy("stem", "demo_id", "id_persona").agg(F.max("_j").alias("in_json"), F.max(~F.col("_j")).alias("in_csv"))
    return (
        per.join(paired, on="stem", how="left_semi")
        .filter(F.col("in_json") != F.col("in_csv"))
        .select("stem", "demo_id", "id_persona", F.when(F.col("in_csv"), "json").otherwise("csv").alias("missing_from"))
    )


def republish_messages(json_records: DataFrame) -> DataFrame:
    """One keyed JSON message per first archived record whose target is a zone topic."""
    first = first_archived(json_records.filter(F.col("id_persona").isNotNull()))
    value = P.record_json(list(FIELD_NAMES), ["ingreso_mensual"]).cast("binary")
    return first.filter(F.col("topic_destino").isin(list(ZONE_TOPICS))).select(
        "file_name",
        "first_line_no",
        F.col("topic_destino").alias("topic"),
        F.col("id_persona").cast("string").cast("binary").alias("key"),
        value.alias("value"),
    )


def repaired_records(records: DataFrame) -> DataFrame:
    """One record per stem (file name without extension) and person: the JSON file's first, or else the CSV file's."""
    stem = F.regexp_replace("file_name", r"\.(json|csv)$", "").alias("stem")
    rest = [n for n in FIELD_NAMES if n not in ("demo_id", "id_persona")]
    best = F.min(F.struct(F.col("file_name").endswith(".csv"), "first_line_no", *rest)).alias("_f")
    agg = first_archived(records).groupBy(stem, "demo_id", "id_persona").agg(best)
    return agg.select("stem", *[F.col(n if n in ("demo_id", "id_persona") else f"_f.{n}").alias(n) for n in FIELD_NAMES])
