"""Jobs over the gateway's request log and its access rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import activity as act
from logsift.operators import gateway as gw
from logsift.plans.activity_jobs import EVENTS_CTE
from logsift.session import fresh_dir
from logsift.sources.tables import read_logs, read_table
from logsift.sources.text import write_table


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return gw.judge_requests(read_table(spark, data_dir, "gateway_log"), read_table(spark, data_dir, "access_rules"))


def gateway_access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the access rules allow each gateway request, and the rule that decides."""
    return _judged(spark, data_dir).drop("status")


def path_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and path, how the rules judge its requests and where the gateway answered otherwise."""
    return gw.policy_report(_judged(spark, data_dir))


def gateway_rule_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access rules as one ordered list per host, each in a folder of its own for the gateway."""
    return write_rule_lists(spark, data_dir, fresh_dir(spark, "rule-lists"))


def write_rule_lists(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write a folder ``list=HOST`` per named host and ``list=*`` for all others; returns all lists."""
    lists = gw.rule_lists(read_table(spark, data_dir, "access_rules"))
    write_table(lists.withColumn("list", F.coalesce(F.nullif("host", F.lit("")), F.when(F.col("host").isNull(), "*").otherwise("-"))),
                out_dir, partition_by=["list"])
    return spark.read.schema(lists.schema).parquet(out_dir).drop("list")


def gateway_request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each gateway request, the last event of its user until then and the flagged events so far."""
    events = act.unified_events(read_logs(spark, data_dir), read_table(spark, data_dir, "answer_keys"))
    return gw.request_context(read_table(spark, data_dir, "gateway_log"), events)


# ------------------------------------------------------------ reference SQL

_JUDGED_CTES = """
WITH log AS (
  SELECT DISTINCT ON (log_id) log_id, host, method, split_part(target, '?', 1) AS path, status FROM gateway_log
), requests AS (SELECT DISTINCT host, method, path FROM log
), decided AS (
  SELECT q.host, q.method, q.path, arg_min(struct_pack(id := rule_id, action := action),
    struct_pack(size := -length(path_prefix), id := rule_id)) AS rule
  FROM requests q JOIN access_rules r ON starts_with(q.path, r.path_prefix)
    AND (r.host IS NULL OR lower(r.host) = lower(q.host)) AND (r.method IS NULL OR r.method = q.method)
  GROUP BY ALL
), judged AS (
  SELECT log_id, log.host, log.method, log.path, status, rule.id AS rule_id,
    coalesce(rule.action = 'allow', false) AS allowed
  FROM log LEFT JOIN decided d ON log.host IS NOT DISTINCT FROM d.host
    AND log.method IS NOT DISTINCT FROM d.method AND log.path IS NOT DISTINCT FROM d.path
)
"""

GATEWAY_ACCESS_DECISIONS_SQL = _JUDGED_CTES + "SELECT log_id, host, method, path, rule_id, allowed FROM judged"

PATH_POLICY_REPORT_SQL = _JUDGED_CTES + """
SELECT lower(host) AS host, path, count(*) AS requests, count(*) FILTER (allowed) AS allowed,
  count(*) FILTER (NOT allowed) AS denied, count(*) FILTER (NOT allowed AND status < 400) AS served_denied,
  count(*) FILTER (allowed AND status IN (401, 403)) AS refused_allowed
FROM judged GROUP BY ALL
"""

GATEWAY_RULE_LISTS_SQL = """
WITH r AS (SELECT rule_id, lower(host) AS host, method, path_prefix, coalesce(action = 'allow', false) AS allowed FROM access_rules),
named AS (
  SELECT h.host, r.* EXCLUDE (host) FROM (SELECT DISTINCT host FROM r) h JOIN r ON r.host IS NULL OR r.host = h.host)
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY length(path_prefix) DESC, rule_id) AS INTEGER) AS position,
  rule_id, method, path_prefix, allowed
FROM named n WHERE NOT EXISTS (
  SELECT 1 FROM named o WHERE o.host IS NOT DISTINCT FROM n.host AND o.path_prefix = n.path_prefix
    AND o.rule_id < n.rule_id AND (o.method IS NULL OR o.method = n.method))
"""

GATEWAY_REQUEST_CONTEXT_SQL = f"""
WITH {EVENTS_CTE},
e AS (SELECT * FROM lab WHERE "user" IS NOT NULL AND ts IS NOT NULL),
log AS (SELECT DISTINCT ON (log_id) log_id, "user", "at" FROM gateway_log)
SELECT l.log_id, l."user", l."at", newest.source, newest.id, newest.ts, newest.pc, coalesce(flagged, 0) AS flagged
FROM log l LEFT JOIN (
  SELECT log_id, max(struct_pack(ts := e.ts, id := e.id, source := e.source, pc := e.pc)) AS newest, CAST(sum(label) AS BIGINT) AS flagged
  FROM log JOIN e ON e."user" = log."user" AND e.ts AT TIME ZONE 'UTC' <= log."at" GROUP BY log_id) USING (log_id)
"""
