"""Comparing logged results of verified statements with the rows the same statements return now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from canopy.functions.sqltext import unwrap_sql
from canopy.operators.messages import MESSAGE_KEY, one_per_message, result_cell_structs, sm, um
from canopy.operators.turns import with_turns
from canopy.operators.verified import verified_examples

#: Numbers are equal up to this relative difference.
TOLERANCE = 1e-9
STATEMENT_CELLS = "sql_query string, cells array<struct<column: string, numeric: boolean, text: string, number: double>>"


def answered_by_examples(log: DataFrame, agents: DataFrame) -> DataFrame:
    """``conversation_id, seq, sql_query, result``: each logged result with the verified SQL of its turn.

    Only SQL that some agent's examples hold is given, cleaned on both sides.
    """
    data = sm()["data"]
    matched = unwrap_sql(data["matched_query"]["example_query"]["sql_query"])
    msgs = one_per_message(log.select(*MESSAGE_KEY, um().isNotNull().alias("is_question"), matched.alias("sql_query"), data["result"].alias("result")))
    turns = with_turns(msgs)
    authored = verified_examples(agents).select(unwrap_sql("sql_query").alias("sql_query")).distinct()
    used = turns.where("sql_query IS NOT NULL").select("conversation_id", "turn", "sql_query").distinct().join(authored, on="sql_query", how="left_semi")
    return turns.where("result IS NOT NULL").select(*MESSAGE_KEY, "turn", "result").join(used, on=["conversation_id", "turn"]).drop("turn")


def statement_cells(result: DataFrame, sql: str) -> DataFrame:
    """Rows of a statement as ``sql_query, cells``, each cell with its column, text and, in numeric columns, number."""
    names = [f"_{i}" for i in range(len(result.columns))]
    cells = [
        F.struct(
            F.lit(field.name).alias("column"),
            F.lit(isinstance(field.dataType, NumericType)).alias("numeric"),
            F.col(name).cast("string").alias("text"),
            (F.col(name) if isinstance(field.dataType, NumericType) else F.lit(None)).cast("double").alias("number"),
        )
        for name, field in zip(names, result.schema.fields)
    ]
    return result.toDF(*names).select(F.lit(sql).alias("sql_query"), F.array(*cells).alias("cells"))


def _row(cells: Column) -> Column:
    """One text for a row, whatever the order of its columns."""
    return F.to_json(F.array_sort(cells), {"ignoreNullFields": "false"})


def _magnitude(number: Column) -> Column:
    """Equal or neighbouring for numbers that are equal up to the tolerance."""
    return F.coalesce(F.rint(F.ln(F.abs(number)) / (10 * TOLERANCE)), F.lit(0.0))


def compare_results(answers: DataFrame, current: DataFrame, planned: DataFrame) -> DataFrame:
    """Per answer, its logged rows, the rows its SQL returns now, those in both, and whether they differ.

    ``current`` holds ``statement_cells`` of all statements and ``planned`` the ``sql_query`` of
    those that ran; the counts of others are null. Numbers are compared by value: a logged
    number takes the form of the current one of its column that it equals, then whole rows are
    joined on their text, so no row is compared with all others.
    """
    key = [*MESSAGE_KEY, "sql_query"]
    now = current.select("sql_query", F.inline("cells"))
    numeric = now.where("numeric").select("sql_query", "column", F.lit(True).alias("numeric")).distinct()
    numbers = now.where("number IS NOT NULL").select("sql_query", "column", F.col("number").alias("known")).distinct()
    near = numbers.withColumn("magnitude", F.explode(F.array(*(_magnitude(F.col("known")) + d for d in (-1.0, 0.0, 1.0)))))

    logged = answers.select(*key, F.inline(result_cell_structs(F.col("result"))))
    logged = logged.join(numeric, on=["sql_query", "column"], how="left")
    logged = logged.withColumn("number", F.when(F.col("numeric"), F.col("value").try_cast("double")))
    asked = logged.where("number IS NOT NULL").select("sql_query", "column", "number").distinct().withColumn("magnitude", _magnitude(F.col("number")))
    apart = F.abs(F.col("number") - F.col("known"))
    equal = (F.col("number") == F.col("known")) | (apart <= TOLERANCE * F.greatest(F.abs("number"), F.abs("known")))
    same = asked.join(near, on=["sql_query", "column", "magnitude"]).where(equal).groupBy("sql_query", "column", "number").agg(F.min_by("known", apart).alias("known"))

    value = F.when(F.col("known").isNotNull(), F.col("known").cast("string")).otherwise(F.col("value"))
    rows = logged.join(same, on=["sql_query", "column", "number"], how="left").groupBy(*key, "row_index").agg(
        _row(F.collect_list(F.struct("column", value.alias("value")))).alias("row")
    )
    shown = F.transform("cells", lambda c: F.struct(c["column"].alias("column"), F.coalesce(c["number"].cast("string"), c["text"]).alias("value")))
    current_rows = current.select("sql_query", _row(shown).alias("row")).groupBy("sql_query", "row").agg(F.count(F.lit(1)).alias("now"))
    shared = (
        rows.groupBy(*key, "row").agg(F.count(F.lit(1)).alias("then"))
        .join(current_rows, on=["sql_query", "row"])
        .groupBy(*key).agg(F.sum(F.least("then", "now")).alias("same_rows"))
    )
    totals = planned.join(current.groupBy("sql_query").agg(F.count(F.lit(1)).alias("n")), on="sql_query", how="left").select(
        "sql_query", F.coalesce("n", F.lit(0)).alias("current_rows")
    )
    n_logged = F.coalesce(F.when(F.col("result")["data"].isNotNull(), F.size(F.col("result")["data"])), F.lit(0)).cast("long")
    ran = F.col("current_rows").isNotNull()
    found = answers.select(*key, n_logged.alias("logged_rows")).join(totals, on="sql_query", how="left").join(shared, on=key, how="left")
    found = found.withColumn("same_rows", F.when(ran, F.coalesce("same_rows", F.lit(0))))
    differ = (F.col("logged_rows") != F.col("current_rows")) | (F.col("current_rows") != F.col("same_rows"))
    return found.select(*key, "logged_rows", "current_rows", "same_rows", F.when(ran, differ).alias("stale"))
