"""Natural groups of accounts on small made-up metrics, against all possible splits."""

from __future__ import annotations

import itertools
import random
import threading

import numpy as np
import pytest

from ledgerflow.plans import clusters
from ledgerflow.plans.clusters import METRICS, cluster_accounts, with_mid_shares
from ledgerflow.plans.behaviour import segment_overlap

SCHEMA = "account_id string, recency_days int, frequency long, monetary_avg double, segment string"


def _accounts(spark, metrics):
    rows = [(f"A{k}", *values, "DORMANT" if k % 2 else "AT_RISK") for k, values in enumerate(metrics)]
    return spark.createDataFrame(rows, SCHEMA)


def _points(metrics):
    """Half-equal rank shares, by comparing all pairs."""
    values = np.array(metrics, float)
    pairs = values[:, None, :], values[None, :, :]
    return ((pairs[1] < pairs[0]).mean(axis=1) + (pairs[1] == pairs[0]).mean(axis=1) / 2)


def _error(points, clusters):
    groups = [points[np.array(clusters) == c] for c in set(clusters)]
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def test_shares_count_half_of_equal_values(spark):
    draw = random.Random(1)
    metrics = [(draw.randint(-3, 40), draw.randint(1, 5), draw.randint(1, 900) / 4) for _ in range(700)]
    rows = with_mid_shares(_accounts(spark, metrics), METRICS).collect()
    got = {r["account_id"]: [r[f"{m}_share"] for m in METRICS] for r in rows}
    want = _points(metrics)
    assert len(rows) == 700
    assert all(got[f"A{k}"] == pytest.approx(list(point)) for k, point in enumerate(want))


def test_split_is_as_good_as_the_best_of_all(spark):
    draw = random.Random(3)
    metrics = [(draw.randint(0, 90), draw.randint(1, 9), float(draw.randint(5, 500))) for _ in range(9)]
    out = {r["account_id"]: r for r in cluster_accounts(_accounts(spark, metrics)).collect()}
    clusters = [out[f"A{k}"]["cluster"] for k in range(9)]
    points = _points(metrics)
    best = min(_error(points, split) for split in itertools.product(range(4), repeat=9) if split[0] == 0)
    assert _error(points, clusters) <= best * 1.03
    spend = [np.mean([m[2] for m, c in zip(metrics, clusters, strict=True) if c == k]) for k in (1, 2, 3, 4)]
    assert spend == sorted(spend, reverse=True)


def test_searches_for_a_split_run_side_by_side(spark, monkeypatch):
    draw = random.Random(5)
    metrics = [(draw.randint(0, 90), draw.randint(1, 9), float(draw.randint(5, 500))) for _ in range(40)]
    all_started = threading.Barrier(clusters.STARTS, timeout=60)

    class Search(clusters.KMeans):
        def fit(self, *args):
            all_started.wait()
            return super().fit(*args)

    monkeypatch.setattr(clusters, "KMeans", Search)
    assert {r["cluster"] for r in cluster_accounts(_accounts(spark, metrics)).collect()} == {1, 2, 3, 4}


def test_few_distinct_accounts_and_none(spark):
    metrics = [(1, 1, 5.0), (1, 1, 5.0), (9, 2, 7.0), (3, 3, 1.0)]
    clustered = cluster_accounts(_accounts(spark, metrics))
    assert {r["account_id"]: r["cluster"] for r in clustered.collect()} == {"A0": 2, "A1": 2, "A2": 1, "A3": 3}
    overlap = {(r["segment"], r["cluster"]): tuple(r)[2:] for r in segment_overlap(clustered).collect()}
    assert overlap["AT_RISK", 2] == (1, 50.0, 50.0) and overlap["DORMANT", 3] == (1, 50.0, 100.0)
    none = cluster_accounts(_accounts(spark, metrics).limit(0))
    assert none.count() == 0 and none.columns[-1] == "cluster"
