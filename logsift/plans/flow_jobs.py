"""Jobs over the network-flow captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import flows as fl
from logsift.sources.tables import read_table

SPLIT_SEED = 42
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.03


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flows")


def flow_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All captures in one table, rows dirty by the literal rule dropped."""
    return fl.as_vectors(fl.clean(_flows(spark, data_dir), "literal"), "capture")


def drop_nonfinite_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose two text rate fields are finite numbers, features as doubles."""
    return fl.as_vectors(fl.clean(_flows(spark, data_dir), "finite"), "capture")


def flow_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite-cleaned, labelled flows as a 78-value feature vector and the class."""
    return fl.as_vectors(fl.labelled(fl.clean(_flows(spark, data_dir), "finite")))


def balanced_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal-cleaned, labelled flows with every class doubled up to at least 3,000 rows."""
    kept = fl.labelled(fl.clean(_flows(spark, data_dir), "literal"))
    return (fl.oversample(kept)
            .select("flow_id", "copy_no", "capture", fl.feature_array().alias("features"), "label"))


def oversample_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: kept rows, doubling factor and rows after oversampling."""
    return fl.oversample_plan(fl.labelled(fl.clean(_flows(spark, data_dir), "literal")))


def flow_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class, raw and after each cleaning mode, most frequent first."""
    return fl.class_counts(_flows(spark, data_dir))


def capture_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per capture file and class."""
    return fl.capture_class_counts(_flows(spark, data_dir))


def flow_dirt_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: rows, rows each cleaning mode drops, and unlabelled rows."""
    return fl.dirt_by_capture(_flows(spark, data_dir))


def duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of flows repeating the same features and class under different numbers."""
    return fl.duplicate_groups(_flows(spark, data_dir))


def encode_labels_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes given in order of first appearance along flow_id."""
    encoded, _ = fl.encode_first_seen(_flows(spark, data_dir))
    return encoded.select("flow_id", "label", "code")


def encode_labels_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of classes coded 0..K-1 in code-point order."""
    return fl.encode_sorted(_flows(spark, data_dir))


def flow_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of every feature of the clean flows."""
    return fl.feature_moments(fl.clean(_flows(spark, data_dir), "finite"))


def standardize_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of all 78 features of the clean flows."""
    return fl.standardize(fl.clean(_flows(spark, data_dir), "finite")).select("flow_id", "z")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled clean flows, exact per class."""
    kept = fl.labelled(fl.clean(_flows(spark, data_dir), "finite")).select("flow_id", "label")
    return fl.stratified_split(kept, 0.8, SPLIT_SEED)


def sample_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 3% Bernoulli sample of all flows."""
    return fl.sample(_flows(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED).select(
        "flow_id", "capture", "label")


def capture_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of a capture strays from that of all others; a classifier trained on those may fail there."""
    return fl.capture_drift(read_table(spark, data_dir, "flows"))


# ------------------------------------------------------------ reference SQL

_FEATURE_LIST = ", ".join(
    f"TRY_CAST(f{i} AS DOUBLE)" if i in (14, 15) else f"CAST(f{i} AS DOUBLE)" for i in range(78))
_LITERAL_KEEP = "NOT (f14 IS NOT DISTINCT FROM 'Nan' OR f15 IS NOT DISTINCT FROM 'Infinity')"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_FINITE_KEEP = (f"coalesce(regexp_matches(f14, {_DEC}) AND isfinite(TRY_CAST(f14 AS DOUBLE)), false) "
                f"AND coalesce(regexp_matches(f15, {_DEC}) AND isfinite(TRY_CAST(f15 AS DOUBLE)), false)")

FLOW_MERGE_SQL = f"""
SELECT flow_id, capture, [{_FEATURE_LIST}] AS features, label FROM flows WHERE {_LITERAL_KEEP}
"""

DROP_NONFINITE_FLOWS_SQL = f"""
SELECT flow_id, capture, [{_FEATURE_LIST}] AS features, label FROM flows WHERE {_FINITE_KEEP}
"""

FLOW_FEATURE_VECTORS_SQL = f"""
SELECT flow_id, [{_FEATURE_LIST}] AS features, label FROM flows
WHERE {_FINITE_KEEP} AND label IS NOT NULL
"""

OVERSAMPLE_PLAN_SQL = f"""
WITH s AS (SELECT label, count(*) AS rows FROM flows
           WHERE {_LITERAL_KEEP} AND label IS NOT NULL GROUP BY label),
p AS (SELECT label, rows,
        (SELECT min(c) FROM (SELECT CAST(pow(2, k) AS BIGINT) AS c FROM range(0, 40) t(k))
         WHERE rows * c >= 3000) AS copies FROM s)
SELECT label, rows, copies, rows * copies AS rows_after FROM p
"""

BALANCED_FLOWS_SQL = f"""
WITH p AS ({OVERSAMPLE_PLAN_SQL}),
k AS (SELECT * FROM flows WHERE {_LITERAL_KEEP} AND label IS NOT NULL)
SELECT k.flow_id, CAST(c.copy_no AS INTEGER) AS copy_no, k.capture,
  [{_FEATURE_LIST}] AS features, k.label
FROM k JOIN p ON k.label = p.label
CROSS JOIN LATERAL (SELECT range + 1 AS copy_no FROM range(0, p.copies)) c
"""

FLOW_CLASS_COUNTS_SQL = f"""
SELECT label, count(*) AS raw, count(*) FILTER (WHERE {_LITERAL_KEEP}) AS kept_literal,
  count(*) FILTER (WHERE {_FINITE_KEEP}) AS kept_finite
FROM flows WHERE label IS NOT NULL GROUP BY label ORDER BY raw DESC, label
"""

CAPTURE_CLASS_COUNTS_SQL = """
SELECT capture, label, count(*) AS flows FROM flows WHERE label IS NOT NULL GROUP BY capture, label
"""

FLOW_DIRT_BY_CAPTURE_SQL = f"""
SELECT capture, count(*) AS flows,
  count(*) FILTER (WHERE NOT ({_LITERAL_KEEP})) AS dropped_literal,
  count(*) FILTER (WHERE NOT ({_FINITE_KEEP})) AS dropped_finite,
  count(*) FILTER (WHERE label IS NULL) AS null_labels
FROM flows GROUP BY capture
"""

DUPLICATE_FLOWS_SQL = f"""
SELECT min(flow_id) AS first_flow_id, count(*) AS copies, label FROM flows
GROUP BY {", ".join(f"f{i}" for i in range(78))}, label HAVING count(*) >= 2
"""

ENCODE_LABELS_FIRST_SEEN_SQL = """
WITH d AS (SELECT label, CAST(row_number() OVER (ORDER BY min(flow_id)) - 1 AS INTEGER) AS code
           FROM flows WHERE label IS NOT NULL GROUP BY label)
SELECT f.flow_id, f.label, d.code FROM flows f LEFT JOIN d ON f.label = d.label
"""

ENCODE_LABELS_SORTED_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY label COLLATE "binary") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT label FROM flows WHERE label IS NOT NULL)
"""

FLOW_FEATURE_MOMENTS_SQL = f"""
WITH k AS (SELECT [{_FEATURE_LIST}] AS v FROM flows WHERE {_FINITE_KEEP}),
u AS (SELECT i, v[i + 1] AS x FROM k CROSS JOIN range(0, 78) t(i))
SELECT 'f' || i AS feature, avg(x) AS mean, stddev_pop(x) AS stddev FROM u GROUP BY i
"""
