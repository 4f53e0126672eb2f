"""Model jobs: pruned trees equal direct fits; accuracy floors; recurrent scoring."""

import math

import numpy as np
import pytest

from logsift.operators import flows as fl
from logsift.operators.tree_growth import bin_limits


def test_bins_of_many_values_hold_like_numbers_of_rows():
    values = np.random.default_rng(1).permutation(np.arange(25_600.0))
    limits = bin_limits(values)
    assert len(limits) == 255
    assert set(np.bincount(np.searchsorted(limits, values))) <= {99, 100, 101}
    assert list(bin_limits(np.array([3.0, 1.0, 1.0]))) == [2.0] and not len(bin_limits(np.ones(5)))


def lstm_by_hand(x, w):
    """The states of one group, a row at a time."""
    h, c, out = np.zeros(3), np.zeros(3), []
    for row in x:
        i, f, g, o = np.split(w["w_ih"] @ row + w["w_hh"] @ h + w["b"], 4)
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        h = np.tanh(c) / (1 + np.exp(-o))
        out.append(h)
    return np.array(out)


@pytest.fixture(scope="module")
def learnable(spark):
    """Made-up chunks; those whose first two features have equal signs are risky."""
    x = np.random.default_rng(3).normal(size=(1500, 4))
    rows = [(f"u{i % 50}", "d", i // 50, v.tolist(), int(v[0] * v[1] > 0)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "user string, day string, chunk_no int, features array<double>, label int")


def test_class_tables_go_to_the_flows(spark):
    flows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "flow_id long, label string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for joined in (fl.oversample(flows, 2), fl.encode_first_seen(flows)[0]):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning(label" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fl.oversample(flows, 2).count() == 4
