"""Access rules of the gateway, applied to its request log.

A rule names the start of a path and, optionally, a host and a method. The
longest start that fits decides; of equally long ones, the smallest rule
number. What no rule allows is denied.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REQUEST = ["host", "method", "path"]


def lower_host(host: str | Column) -> Column:
    """Host names ignore the case of A-Z, and of no other letter."""
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def same_values(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all ``columns``, null being a value of its own."""
    tests = [left[c].eqNullSafe(right[c]) for c in columns]
    out = tests[0]
    for test in tests[1:]:
        out &= test
    return out


def deciding_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, method, path, rule_id, allowed) for the distinct ``requests`` that a rule fits.

    Instead of trying every rule, each request looks up its own path cut to
    the lengths that rules have, with and without its host and method. A
    lookup finds one rule at most, so no popular path start multiplies rows."""
    unique = (rules.select("rule_id", "action", lower_host("host").alias("host"), "method",
                           F.col("path_prefix").alias("start"))
              .groupBy("host", "method", "start").agg(F.min(F.struct("rule_id", "action")).alias("rule")))
    lengths = [r[0] for r in unique.select(F.length("start")).distinct().collect()]  # at most the longest start
    none = F.lit(None).cast("string")
    lookups = (requests.select(*[F.col(c).alias(f"of_{c}") for c in REQUEST])
               .withColumn("size", F.explode(F.lit(lengths).cast("array<int>")))
               .where(F.col("size") <= F.length("of_path"))
               .withColumn("start", F.col("of_path").substr(F.lit(1), F.col("size")))
               .withColumn("host", F.explode(F.array_distinct(F.array("of_host", none))))
               .withColumn("method", F.explode(F.array_distinct(F.array("of_method", none)))))
    found = lookups.join(unique, same_values(lookups, unique, ["start", "host", "method"]))
    best = F.min(F.struct(-F.col("size"), F.col("rule.rule_id"), F.col("rule.action").alias("action")))
    return (found.groupBy(*[F.col(f"of_{c}").alias(c) for c in REQUEST]).agg(best.alias("best"))
            .select(*REQUEST, "best.rule_id", (F.col("best.action") == "allow").alias("allowed")))


def judge_requests(log: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per log entry with its ``path`` (without the query part), the deciding ``rule_id`` and ``allowed``."""
    log = log.dropDuplicates(["log_id"]).withColumn("path", F.substring_index("target", "?", 1))
    plain = log.withColumn("exact_host", F.col("host")).withColumn("host", lower_host("host"))
    decided = deciding_rules(plain.select(*REQUEST).distinct(), rules)
    return (plain.join(decided, same_values(plain, decided, REQUEST), "left")
            .select("log_id", plain["exact_host"].alias("host"), plain["method"], plain["path"], "status", "rule_id",
                    F.coalesce("allowed", F.lit(False)).alias("allowed")))


def policy_report(judged: DataFrame) -> DataFrame:
    """Per host and path: requests, how the rules judge them, and where the gateway answered otherwise."""
    return judged.groupBy(lower_host("host").alias("host"), "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("allowed").alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"),
        F.count_if(~F.col("allowed") & (F.col("status") < 400)).alias("served_denied"),
        F.count_if(F.col("allowed") & F.col("status").isin(401, 403)).alias("refused_allowed"))


def rule_lists(rules: DataFrame) -> DataFrame:
    """One ordered list of rules per host, to be applied first match first.

    A host's list has its own rules and those for any host; the list of a null
    host, only the latter, serves all other hosts. A rule that never decides,
    as an earlier one fits whatever it fits, is left out."""
    rules = rules.select("rule_id", lower_host("host").alias("host"), "method", "path_prefix",
                         F.col("action").eqNullSafe("allow").alias("allowed"))

    def deciding(rules: DataFrame, *lists: str) -> DataFrame:
        alike = Window.partitionBy(*lists, "path_prefix")
        first_for_all = F.min(F.when(F.col("method").isNull(), F.col("rule_id"))).over(alike)
        first = F.min("rule_id").over(Window.partitionBy(*lists, "path_prefix", "method"))
        return (rules.withColumn("_first", F.least(first, first_for_all)).where(F.col("rule_id") == F.col("_first"))
                .drop("_first"))

    own, shared = rules.where("host is not null"), deciding(rules.where("host is null")).drop("host")
    hosts = own.select("host").distinct()
    # Each host really gets a copy of every shared rule; those that can't decide anywhere are gone by now.
    copies = shared.crossJoin(hosts).select(own.columns)
    named = deciding(own.unionByName(copies), "host")
    lists = named.unionByName(shared.withColumn("host", F.lit(None).cast("string")))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc(F.length("path_prefix")), "rule_id"))
    return lists.select("host", place.alias("position"), "rule_id", "method", "path_prefix", "allowed")


def request_context(log: DataFrame, events: DataFrame) -> DataFrame:
    """What was known of its user when each request came: the last event until then, and flagged events so far.

    ``events`` has source, id, user, pc, ts and label. Requests and events of a
    user meet day by day; each day starts from what the days before it left,
    which is one row a day, so a busy user is spread over many tasks."""
    event = F.struct("ts", "id", "source", "pc")
    known = events.where("user is not null and ts is not null").select(
        "user", F.col("ts").alias("t"), event.alias("event"), "label", F.lit(None).cast("long").alias("log_id"))
    asked = log.dropDuplicates(["log_id"]).select(
        "user", F.col("at").alias("t"), F.lit(None).cast(known.schema["event"].dataType).alias("event"), F.lit(0).alias("label"), "log_id")
    rows = known.unionByName(asked).withColumn("day", F.floor(F.unix_seconds("t") / 86_400))
    by_time = Window.partitionBy("user", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("user", "day").agg(F.max("event").alias("last"), F.sum("label").alias("flags"))
            .select(F.col("user").alias("of"), F.col("day").alias("on"), F.max("last").over(before).alias("earlier"),
                    F.coalesce(F.sum("flags").over(before), F.lit(0)).alias("flags")))
    now = (rows.withColumn("last", F.max("event").over(by_time)).withColumn("flagged", F.sum("label").over(by_time))
           .where("log_id is not null"))
    found = now.join(days, F.col("user").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
    last = F.coalesce("last", "earlier")
    return found.select("log_id", "user", F.col("t").alias("at"), *[last[c].alias(c) for c in ("source", "id", "ts", "pc")],
                        (F.col("flagged") + F.col("flags")).alias("flagged"))
