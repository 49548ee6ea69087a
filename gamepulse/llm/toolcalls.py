"""Tool calls of conversations, linked to their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """conv_id, call_id, level: 0 for calls that need no other, else one more than the highest they need.

    Calls on a cycle, or behind one, have no row. Each turn settles the calls whose needs are all
    settled, so there are as many turns as the longest chain is long.
    """
    pair = ["conv_id", "call_id"]
    settled = calls.join(needs, pair, "anti").withColumn("level", F.lit(0)).checkpoint()
    open_, level, new = needs.checkpoint(), 0, settled
    while not new.isEmpty() and not open_.isEmpty():
        level += 1
        done = new.select("conv_id", F.col("call_id").alias("needed"))
        left = open_.join(done, ["conv_id", "needed"], "anti").checkpoint()
        new = (open_.select(*pair).distinct().join(left, pair, "anti")
               .withColumn("level", F.lit(level)).checkpoint())
        settled, open_ = settled.unionByName(new), left
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, with its result, its place in the order of needs, and its JSON record.

    calls: conv_id, call_id, turn, name, arguments (JSON), needs (array of call ids, may be null).
    results: conv_id, call_id, turn, content. schemas: name, parameter, type (a JSON type: string,
    integer, number, boolean, object or array), required; a row with a null parameter declares a
    tool that takes none.

    Returns conv_id, call_id, turn, `level`, `status` and `record`. Sorted by level, turn and
    call_id, a conversation's calls stand behind all that they need. `status` is the first that
    holds of: unknown_tool, invalid_json, missing_argument, unknown_argument, wrong_type,
    missing_need (a call that doesn't exist), cycle (level is null), no_result, ok. `record` has
    its keys sorted and no white space. Of repeated calls or results with one id, the one of the
    lowest turn counts (then the smallest text). Rows with a null id are left out. Other columns
    don't matter.
    """
    pair = ["conv_id", "call_id"]

    def once(table: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("first")
        return table.where("conv_id is not null and call_id is not null").groupBy(*pair).agg(first).select(*pair, "first.*")

    calls = once(calls.withColumn("needs", F.array_sort(F.array_distinct(F.array_compact(F.coalesce("needs", F.array().cast("array<string>")))))),
                 "name", "arguments", "needs").checkpoint()
    results = once(results, "content").select(*pair, "content", F.lit(True).alias("answered"))
    needs = calls.select(*pair, F.explode("needs").alias("needed"))
    known = calls.select("conv_id", F.col("call_id").alias("needed"))
    missing = needs.join(known, ["conv_id", "needed"], "anti").select(*pair).distinct().withColumn("missing", F.lit(True))
    levels = _levels(calls.select(*pair), needs.join(known, ["conv_id", "needed"], "semi"))
    tools = (schemas.where("name is not null").groupBy("name")
             .agg(F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters")))

    value = F.expr("try_parse_json(arguments)")
    fields = F.expr("from_json(if(schema_of_variant(value) like 'OBJECT%', arguments, null), 'map<string, variant>')")
    kind = F.expr("""transform(map_entries(fields), f -> named_struct('name', f.key, 'type',
        case when f.value is null or is_variant_null(f.value) then 'null'
             when schema_of_variant(f.value) like 'OBJECT%' then 'object' when schema_of_variant(f.value) like 'ARRAY%' then 'array'
             when schema_of_variant(f.value) = 'BIGINT' then 'integer' when schema_of_variant(f.value) = 'STRING' then 'string'
             when schema_of_variant(f.value) = 'BOOLEAN' then 'boolean' else 'number' end))""")
    status = F.expr("""case when parameters is null then 'unknown_tool' when fields is null then 'invalid_json'
        when exists(parameters, p -> p.required and not exists(given, g -> g.name = p.parameter and g.type <> 'null')) then 'missing_argument'
        when exists(given, g -> not exists(parameters, p -> p.parameter = g.name)) then 'unknown_argument'
        when exists(given, g -> g.type <> 'null' and exists(parameters, p -> p.parameter = g.name and p.type <> g.type
                                                            and not (p.type = 'number' and g.type = 'integer'))) then 'wrong_type'
        when missing then 'missing_need' when level is null then 'cycle' when answered is null then 'no_result' else 'ok' end""")
    linked = (calls.join(results, pair, "left").join(levels, pair, "left").join(missing, pair, "left").join(tools, "name", "left")
              .withColumn("value", value).withColumn("fields", fields).withColumn("given", kind).withColumn("status", status))
    text = F.to_json(F.struct(F.when(F.col("fields").isNotNull(), F.col("value")).alias("arguments"), F.col("call_id").alias("id"), "name", "needs",
                              F.col("content").alias("result"), "status"), {"ignoreNullFields": "false"})
    return linked.select(*pair, "turn", "level", "status", text.alias("record"))
