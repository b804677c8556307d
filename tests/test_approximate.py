"""Approximate queries stay within their stated error, checked against brute force."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deskflow import jobs


def _rank_ok(values, q, answer) -> bool:
    """Some position p (1-based) holding ``answer`` satisfies |p - qN| <= 0.01N + 1."""
    values = sorted(values)
    n = len(values)
    return any(v == answer and abs(p - q * n) <= 0.01 * n + 1 for p, v in enumerate(values, start=1))


def test_approx_distinct_contacts_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["instance"], r["account_id"]): r for r in jobs.approx_distinct_contacts_by_account(spark, folder).collect()}
    exact = jobs.stg_conversations(spark, folder).groupBy("instance", "account_id").agg(
        F.count_distinct("contact_id").alias("n"), F.count(F.lit(1)).alias("rows")
    ).collect()
    for r in exact:
        g = got[(r["instance"], r["account_id"])]
        assert g["conversations"] == r["rows"]
        allowed = max(1, 0.05 * r["n"]) if r["n"] < 20 else 0.05 * r["n"]
        assert abs(g["approx_distinct_contacts"] - r["n"]) <= allowed


def test_approx_median_resolution_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stm = jobs.service_time_metrics(spark, folder)
    values = {}
    for r in stm.select("resolution_level", "resolution_time_minutes").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_median_resolution_by_level(spark, folder).collect():
        vs = values.get(r["resolution_level"], [])
        assert r["resolved_with_time"] == len(vs)
        assert _rank_ok(vs, 0.5, r["approx_median_resolution_time_minutes"])


def test_approx_wait_percentiles_rank_and_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hem = jobs.human_escalation_metrics(spark, folder)
    values = {}
    for r in hem.select("account_id", "account_name", "team_name", "human_wait_until_first_reply_minutes").collect():
        if r[3] is not None:
            values.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in jobs.approx_wait_percentiles_by_team(spark, folder).collect():
        vs = values.get((r["account_id"], r["account_name"], r["team_name"]), [])
        assert r["waits"] == len(vs)
        if not vs:
            assert r["p50_wait_minutes"] is None
            continue
        assert r["p50_wait_minutes"] <= r["p90_wait_minutes"] <= r["p99_wait_minutes"]
        for q, col in [(0.5, "p50_wait_minutes"), (0.9, "p90_wait_minutes"), (0.99, "p99_wait_minutes")]:
            assert _rank_ok(vs, q, r[col])
