"""Reply-log jobs checked against row-by-row Python versions of their rules."""

from __future__ import annotations

import json
import re

import pytest

from canopy.plans import logs

WHERE = ["sf001", "odd"]


def _spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_replay_history_law(spark, sf001):
    """Client-mode rows per question equal the history size plus one."""
    from pyspark.sql import functions as F

    rep = logs.replay_history(spark, sf001).where(F.col("mode") == "client").groupBy("conversation_id", "question_seq").count()
    hs = logs.history_size(spark, sf001).select("conversation_id", F.col("seq").alias("question_seq"), "history_size")
    bad = rep.join(hs, ["conversation_id", "question_seq"]).where(F.col("count") != F.col("history_size") + 1)
    assert bad.count() == 0
