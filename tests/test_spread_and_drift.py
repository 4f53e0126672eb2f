"""Exposure over shared machines, drift between captures and gateway rule lists against direct computations."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators import activity as act
from logsift.operators import flows as fl
from logsift.operators import gateway as gw
from logsift.plans import flow_jobs, gateway_jobs
from logsift.session import fresh_dir


def spread_by_hand(events):
    exposed = {}
    known = sorted((e for e in events if None not in e[:3]), key=lambda e: e[2])
    for ts, same in groupby(known, key=lambda e: e[2]):
        same = list(same)
        for _ in same:  # within a second, exposure crosses any number of events
            for user, pc, _, label in same:
                if label or ("user", user) in exposed or ("pc", pc) in exposed:
                    exposed.setdefault(("user", user), ts)
                    exposed.setdefault(("pc", pc), ts)
    return exposed


@pytest.mark.parametrize("flagged", [0, 1, 3])
def test_exposure_follows_time_over_any_number_of_steps(spark, flagged):
    rng = random.Random(flagged)
    # Made-up events: a user and a machine can share a name; many events share a second.
    events = [(rng.choice(["a", "b", "c", "d", "e", "f", None]), rng.choice(["a", "p1", "p2", "p3", "p4", "p5"]),
               rng.randrange(60), int(i < flagged)) for i in range(60)]
    rows = spark.createDataFrame(events, "user string, pc string, s long, label int").select(
        "user", "pc", F.timestamp_seconds("s").alias("ts"), "label")
    found = act.exposure_spread(rows).select("kind", "name", F.unix_seconds("exposed_at").alias("s")).collect()
    assert {(r["kind"], r["name"]): r["s"] for r in found} == spread_by_hand(events)
    assert len(found) == len({(r["kind"], r["name"]) for r in found})


def test_drift_equals_the_largest_gap_of_the_distributions(spark, sf0001):
    drift = {(r["capture"], r["feature"]): r for r in flow_jobs.capture_drift(spark, sf0001).collect()}
    values = fl.as_vectors(spark.read.parquet(f"{sf0001}/flows.parquet"), "capture").toPandas()
    x = np.array([[np.nan if v is None else v for v in row] for row in values["features"]])
    assert len(drift) == values["capture"].nunique() * fl.N_FEATURES
    for (capture, feature), row in drift.items():
        column, own = x[:, int(feature[1:])], (values["capture"] == capture).to_numpy()
        a, b = (np.sort(column[side & np.isfinite(column)]) for side in (own, ~own))
        assert (row["flows"], row["others"]) == (len(a), len(b))
        if len(a) and len(b):
            at = np.union1d(a, b)
            gap = abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            assert row["distance"] == pytest.approx(gap)
        else:
            assert row["distance"] is None


def test_first_match_of_a_list_decides_like_all_rules(spark, sf001):
    out = fresh_dir(spark, "rule-lists")
    lists = {}
    for r in gateway_jobs.write_rule_lists(spark, sf001, out).orderBy("position").collect():
        lists.setdefault(r["host"], []).append(r)
    assert len([d for d in os.listdir(out) if d.startswith("list=")]) == len(lists)
    decided = gateway_jobs.gateway_access_decisions(spark, sf001).select(
        gw.lower_host("host").alias("host"), "method", "path", "rule_id", "allowed").distinct().collect()
    for request in decided:
        rules = lists.get(request["host"], lists.get(None, []))
        first = next((r for r in rules if r["method"] in (None, request["method"]) and request["path"].startswith(r["path_prefix"])), None)
        assert (first and first["rule_id"], bool(first and first["allowed"])) == (request["rule_id"], request["allowed"])
