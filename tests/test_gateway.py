"""Access rules on requests made up for the test."""

from logsift.operators import gateway as gw

LOG = "log_id long, host string, method string, target string, status int"
RULES = "rule_id long, host string, method string, path_prefix string, action string"


def test_longest_start_then_smallest_number_decides(spark):
    rules = spark.createDataFrame([
        (9, None, None, "/", "allow"), (4, "A.example", None, "/ad", "deny"), (3, None, "GET", "/ad", "allow"),
        (7, None, None, "/admin/x", "Allow"), (5, "b.example", None, "", "deny")], RULES)
    log = spark.createDataFrame([
        (1, "a.EXAMPLE", "GET", "/admin?x=/admin/x", 200),  # rules 3 and 4 tie in length
        (1, "a.EXAMPLE", "GET", "/admin?x=/admin/x", 200),
        (2, "a.example", "POST", "/admin", 200), (3, None, None, "/admin", 403), (4, "c", "get", "/admin/x/y", 200),
        (5, "b.example", "GET", "?", 404), (6, "c", "GET", "", 200), (7, "c", "GET", "/AD", 401)], LOG)
    judged = gw.judge_requests(log, rules)
    got = {r["log_id"]: (r["host"], r["path"], r["rule_id"], r["allowed"]) for r in judged.collect()}
    assert judged.count() == 7
    assert got == {1: ("a.EXAMPLE", "/admin", 3, True), 2: ("a.example", "/admin", 4, False),
                   3: (None, "/admin", 9, True), 4: ("c", "/admin/x/y", 7, False), 5: ("b.example", "", 5, False),
                   6: ("c", "", None, False), 7: ("c", "/AD", 9, True)}
    report = {(r[0], r[1]): tuple(r[2:]) for r in gw.policy_report(judged).collect()}
    assert report["a.example", "/admin"] == (2, 1, 1, 1, 0)
    assert report["c", "/AD"] == (1, 1, 0, 0, 1)
    assert gw.judge_requests(log, rules.limit(0)).where("allowed or rule_id is not null").count() == 0
