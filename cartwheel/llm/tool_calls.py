"""Linking the tool calls of chats with their results, and writing both as canonical JSON.

Calls and results are joined by identifier. A call may need the results of several others; its
depth in that graph orders the calls so that every call comes after all that it needs. Arguments
are checked against the tool's fields. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartwheel.llm.stages import stored

#: How the types of a tool's fields are called once a value is parsed.
TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL", "array": "ARRAY", "object": "OBJECT"}
#: Depth of a call in a cycle or behind one; far above any number of calls.
ENDLESS = 1 << 50


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: the longest way back over needed calls.

    So every call is deeper than all it needs. It is null for calls in a cycle or behind one. Needed
    calls that don't exist don't count.

    Each round looks up what every needed call itself still waits for. One that waits for nothing is
    settled; one that waits for a single call is skipped, so chains of n calls take log2(n) rounds.
    Only calls that wait for several others hold those behind them up for a round.
    """
    several = isinstance(calls.schema["needs"].dataType, ArrayType)
    needs = calls.select("conv_id", "call_id", F.explode_outer(F.col("needs") if several else F.array("needs")).alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"), F.lit(1).cast("long").alias("steps")).distinct()
    way = F.when(F.col("steps").isNotNull(), F.struct("need", "steps"))
    state = needs.join(known, ["conv_id", "need"], "left").groupBy("conv_id", "call_id").agg(
        F.lit(0).cast("long").alias("depth"), F.collect_set(way).alias("ways"), F.lit(True).alias("moved")
    )
    state = stored(state, "depths")
    count = state.count()
    while not state.filter("moved AND size(ways) > 0").isEmpty():
        needed = state.select("conv_id", F.col("call_id").alias("need"), F.col("depth").alias("low"), F.col("ways").alias("on"))
        hops = state.select("conv_id", "call_id", "depth", F.explode_outer("ways").alias("way")).select("conv_id", "call_id", "depth", "way.*")
        hops = hops.join(needed, ["conv_id", "need"], "left")
        waits, beyond = F.size("on"), F.get("on", F.lit(0))
        steps = F.col("steps") + beyond["steps"]
        endless = (waits == 1) & (steps > count)  # more steps than there are calls
        after = F.when(waits > 1, F.struct("need", "steps")).when((waits == 1) & ~endless, F.struct(beyond["need"].alias("need"), steps.alias("steps")))
        state = hops.groupBy("conv_id", "call_id").agg(
            F.max(F.greatest("depth", F.col("low") + F.col("steps"), F.when(endless, F.lit(ENDLESS)))).alias("depth"),
            F.array_sort(F.collect_set(after)).alias("ways"),
            F.coalesce(F.max(F.col("need").isNotNull() & (waits <= 1)), F.lit(False)).alias("moved"),
        )
        # of several ways to the same call the longest counts
        longest = F.filter("ways", lambda w, i: ~F.get("ways", i + 1)["need"].eqNullSafe(w["need"]))
        state = stored(state.withColumn("ways", longest), "depths")
    return state.select("conv_id", "call_id", F.when((F.size("ways") == 0) & (F.col("depth") < ENDLESS), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per call, with its result, depth, problems and canonical JSON ``line``.

    ``calls``: conv_id, turn, call_id, needs (a call_id, an array of them, or null), tool, arguments
    (JSON text). Repeated calls need what any of them needs.
    ``results``: conv_id, call_id, content. ``fields``: tool, field, type (a key of ``TYPES``),
    required.

    ``problems`` names what is wrong, in order: ``arguments`` (not a JSON object), ``tool``
    (unknown), ``missing:f``, ``type:f``, ``unknown:f``, ``cycle`` and ``result`` (none came).
    Of several results to an identifier the smallest text counts; repeated calls stay separate
    rows; calls without an identifier link with nothing. Keys of ``line`` and of all objects in it are sorted, without blanks.
    """
    schemas = fields.filter("field IS NOT NULL").groupBy("tool").agg(
        F.sort_array(F.collect_set(F.struct("field", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("schema")
    )
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.coalesce("content", F.lit(""))).alias("result"))
    own = calls.select("conv_id", "turn", "call_id", "needs", "tool", "arguments")
    parsed = own.withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    linked = (
        parsed.withColumn("parsed", F.when(is_object, F.col("parsed")))
        .withColumn("given", F.expr("cast(parsed AS map<string, variant>)"))
        .join(schemas, "tool", "left")
        .join(answers, ["conv_id", "call_id"], "left")
        .join(call_depths(calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL")), ["conv_id", "call_id"], "left")
    )
    types = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    value = lambda f: F.element_at("given", f["field"])
    fits = lambda f: F.regexp(F.schema_of_variant(value(f)), F.concat(F.lit("^("), F.element_at(types, f["type"]), F.lit(")")))
    named = lambda label, own, test: F.transform(F.filter(own, test), lambda f: F.concat(F.lit(label), f))
    there = lambda f: F.map_contains_key("given", f["field"])
    names = F.transform("schema", lambda f: f["field"])
    pick = lambda test: F.transform(F.filter("schema", test), lambda f: f["field"])
    always = lambda _: F.lit(True)
    none = F.expr("cast(array() AS array<string>)")
    only = lambda test, label: F.when(test, F.array(F.lit(label))).otherwise(none)
    checked = F.when(
        F.col("given").isNotNull() & F.col("schema").isNotNull(),
        F.concat(
            named("missing:", pick(lambda f: f["required"] & ~there(f)), always),
            named("type:", pick(lambda f: there(f) & ~F.coalesce(fits(f), F.lit(False))), always),
            named("unknown:", F.sort_array(F.array_except(F.map_keys("given"), names)), always),
        ),
    ).otherwise(none)
    problems = F.concat(
        only(F.col("given").isNull(), "arguments"), only(F.col("schema").isNull(), "tool"), checked,
        only(F.col("depth").isNull() & F.col("call_id").isNotNull(), "cycle"), only(F.col("result").isNull(), "result"),
    )
    line = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("result"), F.col("tool")))
    return linked.select("conv_id", "turn", "call_id", "depth", "tool", F.to_json("parsed").alias("arguments"), "result", problems.alias("problems"), line.alias("line"))
