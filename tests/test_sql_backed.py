"""Log, audit and catalog jobs whose results DuckDB statements state exactly."""

from __future__ import annotations

import pytest

from canopy.plans import audit, catalog, logs
from tests.conftest import assert_matches_sql

CASES = [
    (logs.classify_messages, logs.CLASSIFY_MESSAGES_SQL),
    (logs.number_turns, logs.NUMBER_TURNS_SQL),
    (logs.history_size, logs.HISTORY_SIZE_SQL),
    (logs.turn_latency, logs.TURN_LATENCY_SQL),
    (logs.job_messages, logs.JOB_MESSAGES_SQL),
    (logs.distinct_jobs, logs.DISTINCT_JOBS_SQL),
    (logs.conversation_summary, logs.CONVERSATION_SUMMARY_SQL),
    (audit.classify_outcomes, audit.CLASSIFY_OUTCOMES_SQL),
    (audit.effective_principal, audit.EFFECTIVE_PRINCIPAL_SQL),
    (catalog.verified_query_catalog, catalog.VERIFIED_QUERY_CATALOG_SQL),
    (catalog.split_table_refs, catalog.SPLIT_TABLE_REFS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_matches_sql(job(spark, base), base, sql, tol=1e-9)
