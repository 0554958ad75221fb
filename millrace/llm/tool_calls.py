"""Link the tool calls of conversations to their results and serialise them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json import parse_object
from millrace.session import checkpoint_root

CALL_KEY = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)``: 0 for a call that needs no other, else one more than the
    highest level among those it needs. Calls in a circle, and those that need one, have a
    null level; a need that is no call of the conversation is ignored.

    Each round settles the calls whose needs are all settled, so there are as many rounds as
    the longest chain of needs has calls.
    """
    checkpoint_root(calls.sparkSession)
    nodes = calls.select(*CALL_KEY)
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    known = nodes.select("conv_id", F.col("call_id").alias("need"))
    open_needs = needs.join(known, ["conv_id", "need"]).checkpoint()
    levels = nodes.join(open_needs, CALL_KEY, "left_anti").withColumn("level", F.lit(0)).checkpoint()
    newest, settled = levels, levels
    waiting = open_needs.withColumn("level", F.lit(None).cast("int"))
    while not newest.isEmpty():
        done = newest.select("conv_id", F.col("call_id").alias("need"), F.col("level").alias("now"))
        waiting = waiting.join(done, ["conv_id", "need"], "left").select("conv_id", "call_id", "need", F.coalesce("level", "now").alias("level")).checkpoint()
        ready = waiting.groupBy(*CALL_KEY).agg((F.max("level") + 1).alias("level"), F.count_if(F.col("level").isNull()).alias("missing"))
        newest = ready.where("missing = 0").drop("missing").checkpoint()
        waiting = waiting.join(newest.select(*CALL_KEY), CALL_KEY, "left_anti")
        settled = settled.unionByName(newest)
    return nodes.join(settled, CALL_KEY, "left")


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``(conv_id, call_id, errors)`` for calls whose arguments break their tool's schema:
    sorted texts such as ``missing limit``, ``unknown colour`` or ``type of limit``.

    ``parameters`` has ``tool``, ``name``, ``type`` (as Spark names the type of a JSON value,
    such as BIGINT or STRING) and ``required``.
    """
    spark = calls.sparkSession
    given = calls.lateralJoin(spark.tvf.variant_explode(F.col("args").outer()))
    given = given.select(*CALL_KEY, "tool", F.col("key").alias("name"), F.schema_of_variant("value").alias("given"))
    wanted = calls.select(*CALL_KEY, "tool").join(parameters, "tool").select(*CALL_KEY, "tool", "name", "type", "required")
    both = wanted.join(given, [*CALL_KEY, "tool", "name"], "full")
    error = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown "), "name"))
        .when(F.col("given").isNull() & F.col("required"), F.concat(F.lit("missing "), "name"))
        .when(F.col("given") != F.col("type"), F.concat(F.lit("type of "), "name"))
    )
    return both.withColumn("error", error).where("error is not null").groupBy(*CALL_KEY).agg(F.sort_array(F.collect_set("error")).alias("errors"))


def unlinked_turns(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``(conv_id, call_id, turn, problem)`` for each call and result that ``link_tool_calls``
    leaves out: ``call without id``, ``repeated call``, ``result without call`` (those without
    an id among them) and ``repeated result``."""
    first = lambda rows, name: rows.dropna(subset=CALL_KEY).groupBy(*CALL_KEY).agg(F.min("turn").alias(name))
    known, answered = first(calls, "first_call"), first(results, "first_result")
    no_id = F.col("conv_id").isNull() | F.col("call_id").isNull()
    wrong_call = F.when(no_id, "call without id").when(F.col("turn") > F.col("first_call"), "repeated call")
    wrong_result = F.when(F.col("first_call").isNull(), "result without call").when(F.col("turn") > F.col("first_result"), "repeated result")
    found = [
        calls.join(known, CALL_KEY, "left").select(*CALL_KEY, "turn", wrong_call.alias("problem")),
        results.join(known, CALL_KEY, "left").join(answered, CALL_KEY, "left").select(*CALL_KEY, "turn", wrong_result.alias("problem")),
    ]
    return found[0].unionByName(found[1]).where("problem is not null")


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per tool call with its result, place, errors and canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments`` (JSON text) and
    ``needs`` (ids of calls that must come first); ``results`` has ``conv_id``, ``call_id``,
    ``turn`` and ``content``. Calls without an id or conversation are dropped; of several
    with the same id the one with the lowest turn counts, and of several results likewise.
    ``unlinked_turns`` reports all that is left out here.

    Returns ``conv_id``, ``call_id``, ``turn``, ``level`` (sorting by level and turn puts every
    call after those it needs; null in a circle), ``tool``, ``answered``, ``errors`` (empty if
    valid) and ``message``: JSON without blanks, all keys sorted, ``arguments`` null when they
    are no JSON object.
    """
    first = F.min(F.struct("turn", "tool", "arguments", "needs")).alias("call")
    calls = calls.dropna(subset=CALL_KEY).groupBy(*CALL_KEY).agg(first).select(*CALL_KEY, "call.*")
    calls = calls.withColumn("args", parse_object(F.col("arguments")))
    answers = results.dropna(subset=CALL_KEY).groupBy(*CALL_KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    errors = argument_errors(calls, parameters)
    unread = F.when(F.col("args").isNull(), F.array(F.lit("arguments are no object"))).otherwise(F.array().cast("array<string>"))
    body = F.struct(F.col("args").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("answer.content").alias("result"))
    return (
        calls.join(answers, CALL_KEY, "left").join(errors, CALL_KEY, "left").join(call_levels(calls), CALL_KEY, "left")
        .select(
            *CALL_KEY, "turn", "level", "tool", F.col("answer").isNotNull().alias("answered"),
            F.concat(unread, F.coalesce("errors", F.array().cast("array<string>"))).alias("errors"),
            F.to_json(body, {"ignoreNullFields": "false"}).alias("message"),
        )
    )
