"""Link tool calls of conversations to their results and write them as canonical JSON.

Calls and results are joined by conversation and identifier.  A call may use
an earlier result by naming it in its arguments as ``"$result:<identifier>"``;
the calls of a conversation are ordered so that every result stands before the
calls that use it.  Arguments are checked against the tools' parameter schemas.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.session import work_path

CALL = ["conv_id", "call_id"]
USED = r'"\$result:([^"]+)"'
#: JSON Schema types and how Spark names the type of a matching value.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def argument_errors(tool: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What the arguments (a variant) break in their tool's schema, as an array of texts.

    Understands ``properties`` with ``type`` and ``enum``, ``required`` and
    ``additionalProperties``.
    """
    result = F.array(F.lit("unknown tool"))
    for name, schema in schemas.items():
        known = schema.get("properties", {})
        checks = []
        for key, rule in known.items():
            value = F.variant_get(arguments, f"$['{key}']", "variant")
            absent = value.isNull() | F.is_variant_null(value)
            if key in schema.get("required", ()):
                checks.append(F.when(absent, F.lit(f"{key}: missing")))
            kind = F.schema_of_variant(value)
            checks.append(F.when(~absent & ~kind.rlike(f"^{TYPES[rule['type']]}$"), F.lit(f"{key}: not {rule['type']}")))
            if "enum" in rule:
                allowed = F.variant_get(arguments, f"$['{key}']", "string").isin(list(rule["enum"]))
                checks.append(F.when(~absent & ~allowed, F.lit(f"{key}: not an allowed value")))
        if not schema.get("additionalProperties", True):
            extra = F.array_except(F.json_object_keys(F.to_json(arguments)), F.array(*map(F.lit, known)).cast("array<string>"))
            checks.append(F.when(F.size(extra) > 0, F.concat(F.array_join(F.array_sort(extra), ", "), F.lit(": unknown"))))
        found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
        result = F.when(tool == name, found).otherwise(result)
    is_object = F.schema_of_variant(arguments).startswith("OBJECT")
    return F.when(F.coalesce(is_object, F.lit(False)), result).otherwise(F.array(F.lit("arguments are not a JSON object")))


def dependency_steps(calls: DataFrame, folder: str) -> DataFrame:
    """``calls`` with ``step``: one more than the latest step among the calls it uses, null on or behind a cycle.

    Each row of the written tables says that a call comes at least ``weight``
    steps after ``source`` and not before step ``least``.  In every round a row
    moves on to the source of its source, if that has only one left, so a chain
    of calls takes as many rounds as its length has binary digits.  Names of
    unknown calls are no dependency.
    """
    spark = calls.sparkSession
    uses = calls.select(*CALL, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(USED), 1))).alias("source"))
    sources = calls.select("conv_id", F.col("call_id").alias("source"))
    known = uses.join(sources, ["conv_id", "source"], "left_semi")
    first = {"weight": F.col("source").isNotNull().cast("long"), "least": F.lit(0).cast("long"), "moved": F.lit(True)}
    state = calls.select(*CALL).join(known, CALL, "left").withColumns(first)
    state.write.parquet(f"{folder}/round=0")
    longest = calls.groupBy("conv_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    for number in count(1):
        state = spark.read.schema(state.schema).parquet(f"{folder}/round={number - 1}")
        is_open = F.col("source").isNotNull() & (F.col("weight") <= longest)  # more steps than calls lead round a cycle
        if not all(state.agg(F.count_if("moved"), F.count_if(is_open)).first()):
            break
        settled = (
            state.groupBy(*CALL)
            .agg(*(F.max(name).alias(f"next_{name}") for name in ("source", "weight", "least")), F.min("source").alias("other"))
            .filter("next_source <=> other")
            .select("conv_id", F.col("call_id").alias("source"), "next_source", "next_weight", "next_least")
        )
        moved = F.col("next_least").isNotNull()
        source = F.when(moved, F.col("next_source")).otherwise(F.col("source"))
        further = state.filter(is_open).join(settled, ["conv_id", "source"], "left").select(
            *CALL,
            source.alias("source"),
            F.when(source.isNull(), 0).otherwise(F.col("weight") + F.coalesce("next_weight", F.lit(0))).alias("weight"),
            F.greatest("least", F.col("next_least") + F.col("weight")).alias("least"),
            moved.alias("moved"),
        )
        rest = state.filter(~is_open).withColumn("moved", F.lit(False))
        further.unionByName(rest).write.parquet(f"{folder}/round={number}")
    steps = state.groupBy(*CALL).agg(F.when(F.count("source") == 0, F.max("least")).cast("int").alias("step"))
    return calls.join(steps, CALL, "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call or stray result, with its place in the conversation and canonical JSON.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``tool`` and ``arguments``
    (JSON text); ``results``: ``conv_id``, ``turn``, ``call_id`` and
    ``content``.  Of rows that repeat an identifier in a conversation the
    earliest turn counts, then the smallest content; rows without conversation
    or identifier are left out.  Returns ``conv_id``, ``call_id``, ``step``
    (order by it, then by ``call_turn``), ``call_turn``, ``result_turn``,
    ``status`` (``linked``, ``no result``, ``no call``, ``result before
    call``, ``cycle``), ``errors`` of the arguments, and ``json`` with sorted
    keys and no white space.
    """
    folder = work_path(calls.sparkSession, "tool_calls", unique=True)
    first_call = F.min(F.struct("turn", "tool", "arguments")).alias("call")
    first_result = F.min(F.struct("turn", "content")).alias("result")
    known = "conv_id is not null and call_id is not null"
    calls.filter(known).groupBy(*CALL).agg(first_call).select(*CALL, "call.*").write.parquet(f"{folder}/calls")
    own = calls.sparkSession.read.parquet(f"{folder}/calls")
    answers = results.filter(known).groupBy(*CALL).agg(first_result)
    linked = dependency_steps(own, folder).join(answers.hint("shuffle_hash"), CALL, "full")
    arguments = F.try_parse_json("arguments")
    status = (
        F.when(F.col("turn").isNull() & F.col("tool").isNull(), "no call")
        .when(F.col("step").isNull(), "cycle")
        .when(F.col("result").isNull(), "no result")
        .when(F.col("result.turn") < F.col("turn"), "result before call")
        .otherwise("linked")
    )
    is_call = status != "no call"
    line = F.struct(
        arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result.content").alias("result")
    )
    return linked.select(
        *CALL,
        "step",
        F.col("turn").alias("call_turn"),
        F.col("result.turn").alias("result_turn"),
        status.alias("status"),
        F.when(is_call, argument_errors(F.col("tool"), arguments, schemas)).alias("errors"),
        F.to_json(line).alias("json"),
    )
