"""Audit, catalog and verified-query jobs checked against Python versions of their rules."""

from __future__ import annotations

import re
import unicodedata

import pytest

from canopy.operators import graph
from canopy.operators.audit import access_decisions, missing_grants
from canopy.plans import catalog, reports
from canopy.sources.tables import read_table
from tests.conftest import assert_rows_equal

WHERE = ["sf001", "odd"]


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _mode(m):
    return (m.strip().lower() if m is not None else "adc")


def _principal(r):
    m = _mode(r["identity_mode"])
    if m == "end_user":
        return (r["end_user"], None) if r["has_bearer"] else (None, "missing_bearer")
    if m == "impersonate":
        return ("serviceAccount:" + r["target_sa"], None) if r["target_sa"] else (None, "missing_target")
    return ("serviceAccount:" + r["runtime_sa"] if r["runtime_sa"] is not None else None, None)


def _holds(held, principal, perm, resource):
    cands = [resource]
    m = re.match(r"^(projects/[^/]+)(/datasets/[^/]+)?", resource or "")
    if m:
        cands.append(m.group(1))
        if m.group(2):
            cands.append(m.group(1) + m.group(2))
    return any((p, perm, c) in held for p in (principal, "allUsers") for c in cands)


def _norm(q):
    q = q.lower()
    out, prev_space = [], False
    for ch in q:
        ok = unicodedata.category(ch)[0] in "LN"
        if ok:
            out.append(ch)
            prev_space = False
        elif not prev_space:
            out.append(" ")
            prev_space = True
    return "".join(out).strip(" ")


def _grant_gaps(deployments, grants):
    held = {(g["principal"], g["role"], g["resource"]) for g in grants}
    want, seen = [], set()
    for d in deployments:
        if d["service"] in seen:
            continue
        seen.add(d["service"])
        mode, proj = _mode(d["identity_mode"]), f"projects/{d['project']}"
        reader = {"impersonate": d["target_sa"], "end_user": d["invoker"]}.get(mode, d["runtime_sa"])
        needed = []
        if reader:
            reader = reader if mode == "end_user" else "serviceAccount:" + reader
            needed += [(reader, "roles/" + role, proj) for role in ("dataanalytics.dataAgentUser", "bigquery.user", "bigquery.dataViewer")]
        else:
            want.append((d["service"], d["project"], None, None, None))
        if d["invoker"]:
            needed.append((d["invoker"], "roles/run.invoker", f"{proj}/services/{d['service']}"))
        want += [(d["service"], d["project"], *n) for n in needed if n not in held]
        if mode == "impersonate" and d["target_sa"]:
            role, end = "roles/iam.serviceAccountTokenCreator", f"/serviceAccounts/{d['target_sa']}"
            runtime = "serviceAccount:" + d["runtime_sa"]
            if not any(p == runtime and r == role and res.endswith(end) for p, r, res in held):
                want.append((d["service"], d["project"], runtime, role, proj + end))
    return want


def test_grant_gaps_of_each_mode(spark):
    # Made-up deployments: each mode with its account given, empty and missing.
    modes = ["end_user", " End_User ", "impersonate", "adc", "other"]
    people = ["user:a@x.org", "", None]
    deployments = [
        {"service": f"s{i}", "project": "p", "identity_mode": m, "runtime_sa": "run@p", "target_sa": t, "invoker": v}
        for i, (m, t, v) in enumerate((m, t, v) for m in modes for t in ("t@p", "", None) for v in people)
    ]
    grants = [
        {"principal": "user:a@x.org", "role": "roles/bigquery.user", "resource": "projects/p"},
        {"principal": "user:a@x.org", "role": "roles/run.invoker", "resource": "projects/p/services/s0"},
        {"principal": "serviceAccount:run@p", "role": "roles/iam.serviceAccountTokenCreator", "resource": "projects/else/serviceAccounts/t@p"},
    ]
    for held in (grants, grants[:2]):
        found = missing_grants(
            spark.createDataFrame(deployments, "service string, project string, identity_mode string, runtime_sa string, target_sa string, invoker string"),
            spark.createDataFrame(held, "principal string, role string, resource string"),
        )
        assert_rows_equal(_rows(found), _grant_gaps(deployments, held))


def test_coverage_of_replies_in_the_wrong_log(spark, tmp_path):
    formats = {"own": "native", "other": "native", "gone": "a2a", "odd": "csv", "odd_logged": "csv", "none_logged": None}
    tables = {
        "ask_requests": ([(i, f) for i, f in formats.items()], "request_id string, reply_format string"),
        "chat_messages": ([("own",), ("own",), ("odd_logged",)], "request_id string"),
        "a2a_replies": ([("other",), ("none_logged",), ("lost",)], "request_id string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.request_id: r.status for r in reports.request_log_coverage(spark, str(tmp_path)).collect()}
    assert got == {
        "own": "ok", "other": "wrong_log", "gone": "missing_reply", "odd": "ok",
        "odd_logged": "wrong_log", "none_logged": "wrong_log", "lost": "orphan_reply",
    }


def test_access_is_decided_per_distinct_case(spark, sf001):
    requests, grants, roles = (read_table(spark, sf001, t) for t in ("ask_requests", "iam_grants", "role_permissions"))
    plan = access_decisions(requests, grants, roles)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    explode = next(i for i, line in enumerate(lines) if "inline(" in line)
    # What is exploded are the distinct cases: an aggregate of the requests lies under it.
    assert any("+- Aggregate [" in line for line in lines[explode + 1 : explode + 4])


def test_long_chains_take_few_rounds(spark, monkeypatch):
    n, cuts = 150, []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut(df))
    edges = [(f"n{i}", f"n{i + 1}") for i in range(n)] + [("x", "y"), ("y", "x"), ("n7", "x")]
    got = {(r.source, r.target): r.hops for r in graph.shortest_reach(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert len(cuts) <= 10
    chain = {(f"n{i}", f"n{j}"): j - i for i in range(n) for j in range(i + 1, n + 1)}
    side = {(f"n{i}", t): 7 - i + h for i in range(8) for t, h in (("x", 1), ("y", 2))}
    assert got == chain | side | {("x", "y"): 1, ("y", "x"): 1, ("x", "x"): 2, ("y", "y"): 2}


@pytest.mark.parametrize("where", WHERE)
def test_answer_question_batch(spark, request, where):
    import json

    from tests.conftest import duck

    base = request.getfixturevalue(where)
    matches = {r["request_id"]: r for r in catalog.match_verified(spark, base).collect()}
    got = catalog.answer_question_batch(spark, base).collect()
    per = {}
    for r in got:
        per.setdefault(r["request_id"], []).append(r)
    assert set(per) == set(matches)
    sizes = {}
    for rid, m in matches.items():
        rows = per[rid]
        if m["sql_query"] is None:
            assert len(rows) == 1 and rows[0]["matched"] is False and rows[0]["row_json"] is None
            continue
        if m["sql_query"] not in sizes:
            res = duck(base, m["sql_query"])
            sizes[m["sql_query"]] = (len(res), list(res.columns))
        n, cols = sizes[m["sql_query"]]
        assert len(rows) == max(n, 1)
        assert all(r["matched"] and r["example_index"] == m["example_index"] for r in rows)
        if n:
            assert all(list(json.loads(r["row_json"]).keys()) == cols for r in rows)
