"""Approximate summaries stay within their error bounds; the damage model
beats the median estimate on held-out requests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetdesk.operators import analytics, estimates
from fleetdesk.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(request, spark):
    return Tables(spark, data_dir(request.param))


def test_distinct_vehicle_estimates(tables):
    r = tables.requests.filter(F.col("workshop_id").isNotNull() & F.col("vehicle_id").isNotNull())
    exact = {
        row.workshop_id: row.n
        for row in r.groupBy("workshop_id").agg(F.countDistinct("vehicle_id").alias("n")).collect()
    }
    got = {row.workshop_id: row.n_vehicles for row in analytics.approx_distinct_vehicles_by_workshop(tables.requests).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[w] - n) / n for w, n in exact.items()]
    assert all(got[w] == n for w, n in exact.items() if n <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_amount_quantiles_rank_error(tables):
    rows = tables.requests.filter(F.col("charge_amount").isNotNull() & F.col("currency_id").isNotNull())
    amounts: dict[int, list] = {}
    for row in rows.select("currency_id", "charge_amount").collect():
        amounts.setdefault(row.currency_id, []).append(row.charge_amount)
    for row in analytics.charge_amount_quantiles(tables.requests).collect():
        values = sorted(amounts[row.currency_id])
        n = len(values)
        assert row.n == n
        for q, got in zip((0.25, 0.5, 0.75, 0.99), (row.p25, row.p50, row.p75, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_damage_model_beats_median(tables):
    est = {r.request_id: r.estimate for r in estimates.damage_amount_estimates(tables.requests, tables.vehicles).collect()}
    reqs = tables.requests.select("request_id", "charge_amount").collect()
    wanted = {r.request_id for r in reqs if r.request_id % 5 == 0 or r.charge_amount is None}
    assert set(est) == wanted and all(v > 0 for v in est.values())
    train = [float(r.charge_amount) for r in reqs if r.request_id % 5 != 0 and r.charge_amount is not None and r.charge_amount > 0]
    held = [(r.request_id, float(r.charge_amount)) for r in reqs if r.request_id % 5 == 0 and r.charge_amount is not None and r.charge_amount > 0]
    if len(held) < 1000:
        pytest.skip("quality is measured on at least 1,000 held-out requests")
    median = float(np.median(train))
    model_err = np.mean([abs(math.log(est[i]) - math.log(a)) for i, a in held])
    base_err = np.mean([abs(math.log(median) - math.log(a)) for _, a in held])
    assert model_err <= 0.9 * base_err


def test_anomaly_flags_cover_amounts(tables):
    flags = estimates.charge_anomaly_flags(tables.requests, tables.vehicles)
    rows = flags.collect()
    with_amount = tables.requests.filter(F.col("charge_amount").isNotNull()).count()
    assert len(rows) == with_amount
    assert all(r.flagged and r.reason == "non_positive" for r in rows if r.charge_amount <= 0)
    assert all(r.expected > 0 for r in rows)
