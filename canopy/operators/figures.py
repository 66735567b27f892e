"""Where the figures quoted in final answers come from.

An answer says "8,511 trees (approx. 74.6%)". Each such figure is traced to a result that the
conversation had by then, to a share computed from one, or to the question; figures with none of
these sources may be made up.

Figures are rounded, so a source matches if it is at most half a unit of the figure's last place
away. Instead of comparing figures with all numbers of a conversation, every number is rounded to
each number of decimals that the conversation's answers use. After that, sources and figures meet
by equality, and the latest source before a figure is carried forward in turn order without
forming pairs (``asof_last``).

Numbers are compared exactly, up to 22 digits before and 16 after the point; figures with more
digits have no source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.numbers import plain_decimal_value
from canopy.operators.analytics import materialize
from canopy.operators.messages import NUMERIC_RESULT_TYPES, one_per_message, result_cell_structs, sm, um, MESSAGE_KEY
from canopy.operators.turns import asof_last, with_turns

#: A whole run of digits, commas and points between digits that touches no letter or underscore, and a percent sign after it.
FIGURE = r"(?<![A-Za-z_0-9])(?<![0-9][,.]{1,200})[0-9](?:[0-9,.]*[0-9])?+(?![A-Za-z_])%?"
#: A plain or comma-grouped number.
NUMBER = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?%?$"

PLACES = 16
EXACT = f"decimal(38,{PLACES})"


def figures_in(text: Column) -> Column:
    """The figures of a text in order, as written, each with a percent sign that directly follows it."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(FIGURE), F.lit(0))
    return F.filter(runs, lambda run: run.rlike(NUMBER))


def figure_value(figure: Column) -> Column:
    """A figure as an exact number; null if it has too many digits."""
    return F.regexp_replace(figure, "[,%]", "").try_cast(EXACT)


def figure_places(figure: Column) -> Column:
    """How many decimals a figure is written with."""
    return F.least(F.length(F.regexp_extract(figure, r"\.([0-9]+)", 1)), F.lit(PLACES))


def rounded(value: Column, places: Column) -> Column:
    """What the number can be written as with so many decimals: two values if it lies halfway between them."""
    up = F.element_at(F.array(*[F.round(value, k).cast(EXACT) for k in range(PLACES + 1)]), places + 1)
    unit = F.element_at(F.array(*[F.lit(f"1e-{k}").cast(EXACT) for k in range(PLACES + 1)]), places + 1)
    return F.when(F.abs(up - value) * 2 == unit, F.array(up, (up - F.sign(value).cast("int") * unit).cast(EXACT))).otherwise(F.array(up))


def column_shares(results: DataFrame) -> DataFrame:
    """``conversation_id, turn, seq, value``: each number of a result as a percentage of its column's total.

    Totals are taken over all rows, and over the rows that agree in one text column (missing
    text agrees with missing text). ``results`` has the exploded cells of numbers and texts.
    """
    row = ["conversation_id", "turn", "seq", "row_index"]
    numbers = results.where("num_value IS NOT NULL").select(*row, "col_index", "num_value")
    texts = results.where(F.col("type_") == "STRING").select(*row, F.col("col_index").alias("by"), F.col("value").alias("alike"))
    within = numbers.join(texts, on=row).unionByName(numbers.select("*", F.lit(-1).alias("by"), F.lit(None).cast("string").alias("alike")))
    group = ["conversation_id", "turn", "seq", "col_index", "by", "alike"]
    # A group is part of one message's result. Equal numbers of a group have equal shares.
    sums = within.groupBy(*group).agg(F.sum("num_value").alias("total"), F.collect_set("num_value").alias("numbers"))
    shares = sums.where("total != 0").select("conversation_id", "turn", "seq", "total", F.explode("numbers").alias("number"))
    return shares.select("conversation_id", "turn", "seq", (F.col("number") * 100 / F.col("total")).try_cast(EXACT).alias("value"))


def trace_answer_figures(log: DataFrame) -> DataFrame:
    """One row per figure in a final answer: its ``source`` and the latest message that gives it.

    ``result``: a cell of this or an earlier turn holds the figure; ``share``: it is a
    percentage of a column's total in such a result; ``question``: the turn's question holds
    an equal figure; ``none``: it comes from nowhere.
    """
    text, result = sm()["text"], sm()["data"]["result"]
    answer = F.flatten(F.transform(text["parts"], figures_in))
    msgs = one_per_message(
        log.select(
            *MESSAGE_KEY,
            um().isNotNull().alias("is_question"),
            F.when(text["text_type"] == "FINAL_RESPONSE", answer).alias("figures"),
            F.when(um().isNotNull(), F.transform(figures_in(um()["text"]), figure_value)).alias("asked"),
            F.when(result.isNotNull(), result_cell_structs(result)).alias("cells"),
        )
    )
    turns = with_turns(msgs)
    figures = materialize(
        turns.select(*MESSAGE_KEY, "turn", F.posexplode("figures").alias("figure_index", "_f")).select(
            *MESSAGE_KEY, "turn", "figure_index", F.regexp_replace("_f", "%", "").alias("figure"),
            F.col("_f").endswith("%").alias("percent"), figure_value(F.col("_f")).alias("value"), figure_places(F.col("_f")).alias("places"),
        )
    )
    cells = turns.where("cells IS NOT NULL").select("conversation_id", "turn", "seq", F.inline("cells"))
    held = cells.select("conversation_id", "turn", "seq", F.explode(F.transform(figures_in(F.col("value")), figure_value)).alias("value"))
    number = F.when(F.col("type_").isin(NUMERIC_RESULT_TYPES), plain_decimal_value("value"))
    shares = column_shares(cells.withColumn("num_value", number))
    used = figures.select("conversation_id", "places", "percent").distinct()

    def offers(numbers: DataFrame, kind: str, wanted: DataFrame) -> DataFrame:
        """Per turn and rounded number, the latest message offering it."""
        fitted = numbers.where("value IS NOT NULL").distinct().join(wanted.distinct(), on="conversation_id")
        fitted = fitted.select("conversation_id", "turn", "seq", "places", F.explode(rounded(F.col("value"), F.col("places"))).alias("value"))
        return fitted.groupBy("conversation_id", "turn", "places", "value").agg(F.max("seq").alias("source_seq")).withColumn("kind", F.lit(kind))

    offered = offers(held, "result", used.select("conversation_id", "places")).unionByName(
        offers(shares, "share", used.where("percent").select("conversation_id", "places"))
    )
    asks = figures.select(*MESSAGE_KEY, "turn", "figure_index", "places", "value", F.explode(F.when(F.col("percent"), F.array(F.lit("result"), F.lit("share"))).otherwise(F.array(F.lit("result")))).alias("kind"))
    # Offers of a turn come before its figures, whichever was sent first.
    stream = offered.withColumn("asks", F.lit(0)).unionByName(asks.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    stream = materialize(stream.withColumn("offers", F.col("asks") == 0))
    met = asof_last(stream, ["conversation_id", "kind", "places", "value"], "turn", "offers", "source_seq", "found", tiebreak="asks").where("asks = 1")
    traced = met.groupBy(*MESSAGE_KEY, "figure_index").agg(
        F.max(F.when(F.col("kind") == "result", F.col("found"))).alias("result"), F.max(F.when(F.col("kind") == "share", F.col("found"))).alias("share")
    )
    questions = turns.where("is_question").select("conversation_id", "turn", F.col("seq").alias("question"), "asked")
    out = figures.join(traced, on=[*MESSAGE_KEY, "figure_index"]).join(questions, on=["conversation_id", "turn"], how="left")
    asked = F.when(F.array_contains(F.coalesce("asked", F.array().cast(f"array<{EXACT}>")), F.coalesce("value", F.lit(-1).cast(EXACT))), F.col("question"))
    source = F.when(F.col("result").isNotNull(), "result").when(F.col("share").isNotNull(), "share").when(asked.isNotNull(), "question").otherwise("none")
    return out.select(*MESSAGE_KEY, "figure_index", "figure", source.alias("source"), F.coalesce("result", "share", asked).alias("source_seq"))
