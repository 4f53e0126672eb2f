"""Jobs that write their results: the tables a data team keeps and hands on.

Each function reads the source tables from ``data_dir``, writes under
``out_dir`` (which must not hold earlier output, but for ``ingest_requests``) and returns a small report
for the log. Nothing is written into ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logsift.operators import activity as act
from logsift.operators import flows as fl
from logsift.operators import requests as rq
from logsift.operators import sequences as seq
from logsift.plans import flow_jobs, model_jobs, request_jobs
from logsift.session import path_kind
from logsift.sources.tables import read_logs, read_table, table_path
from logsift.sources.text import (read_answer_keys, read_captures, read_csv_header, write_csv,
                                  write_table)
from logsift.streaming import requests as stream


def export_activity(spark: SparkSession, data_dir: str, out_dir: str,
                    answer_key_dir: str | None = None) -> dict:
    """Flagged ids per log kind, the unified labelled table, its quarantine,
    stored sequences, windows read back from them, and the chunk export.

    The answer key is the ``answer_keys`` table, or every headerless file of
    ``answer_key_dir`` when given (first two fields: log kind and id)."""
    keys = (read_answer_keys(spark, answer_key_dir) if answer_key_dir
            else read_table(spark, data_dir, "answer_keys"))
    logs = read_logs(spark, data_dir)
    flagged = act.flagged_ids(keys)
    write_csv(flagged, f"{out_dir}/flagged_ids", header=False, partition_by=["source"])
    write_table(act.unrouted_keys(keys), f"{out_dir}/unrouted_answer_keys")
    write_table(act.bad_event_dates(logs), f"{out_dir}/bad_event_dates")
    events_dir = f"{out_dir}/events"
    write_table(act.unified_events(logs, keys), events_dir)
    events = spark.read.parquet(events_dir)
    write_csv(seq.action_sequences(events), f"{out_dir}/action_sequences")
    stored = read_csv_header(spark, f"{out_dir}/action_sequences",
                             "user string, day date, actions string").fillna({"actions": ""})
    lengths = stored.agg(F.max(F.size(F.split("actions", ","))).alias("longest")).first()
    write_csv(seq.windows_from_text(stored), f"{out_dir}/action_windows")
    write_csv(seq.chunk_text(seq.risky_chunks(events)), f"{out_dir}/chunks", success_marker=False)
    ids_per_kind = {r["source"]: r["n"] for r in
                    flagged.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"flagged_ids": ids_per_kind, "longest_sequence": lengths["longest"]}


def export_flows(spark: SparkSession, data_dir: str, out_dir: str,
                 capture_files: list[str] | None = None) -> dict:
    """The merged captures as headerless text, per-class balanced tables, the
    combined balanced table, the first-seen encoding and a 3% sample.

    Flows come from the ``flows`` table, or from headed capture CSV files."""
    flows = read_captures(spark, capture_files) if capture_files else read_table(spark, data_dir, "flows")
    kept = fl.clean(flows, "literal")
    write_csv(kept, f"{out_dir}/merged", header=False)
    labelled = fl.labelled(kept)
    balanced = fl.oversample(labelled)
    write_table(balanced, f"{out_dir}/balanced_by_class", partition_by=["label"])
    write_table(balanced, f"{out_dir}/balanced")
    encoded, dictionary = fl.encode_first_seen(flows)
    write_table(encoded, f"{out_dir}/encoded")
    write_table(fl.sample(flows, flow_jobs.SAMPLE_FRACTION, flow_jobs.SAMPLE_SEED), f"{out_dir}/sample")
    plan = fl.oversample_plan(labelled).collect()
    return {
        "kept_per_class": {r["label"]: r["rows"] for r in plan},
        "balanced_per_class": {r["label"]: r["rows_after"] for r in plan},
        "codes": {r["label"]: r["code"] for r in dictionary.collect()},
    }


def export_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Stream-ingest the request messages (accepted rows and a quarantine),
    append them to a copy of the stored table, and export that as text."""
    accepted_dir, rejects_dir = f"{out_dir}/requests", f"{out_dir}/rejects"
    src = stream.table_stream(spark, table_path(data_dir, "requests_raw"))
    stream.start_ingest(src, accepted_dir, rejects_dir, f"{out_dir}/checkpoint").awaitTermination()
    store_dir = f"{out_dir}/request_store"
    write_table(read_table(spark, data_dir, "request_store")
                .withColumn("msg_id", F.lit(None).cast("long")), store_dir)
    accepted = stream.read_stored(spark, accepted_dir, request_jobs.ACCEPTED_SCHEMA)
    store = spark.read.parquet(store_dir)
    added = rq.append_requests(store, accepted).join(store.select("req_id"), "req_id", "left_anti")
    added.write.mode("append").parquet(store_dir)
    table = spark.read.parquet(store_dir).repartitionByRange("req_id")
    write_csv(table, f"{out_dir}/request_store_text", header=False)
    write_table(request_jobs.update_where_requests(spark, data_dir), f"{out_dir}/request_store_renamed")
    write_table(request_jobs.delete_where_requests(spark, data_dir), f"{out_dir}/request_store_pruned")
    reasons = stream.read_stored(spark, rejects_dir, request_jobs.REJECTS_SCHEMA) \
        .groupBy("reason").count().collect()
    return {"stored_rows": table.count(), "rejects": {r["reason"]: r["count"] for r in reasons}}


def ingest_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Store the request messages that arrived since the last start on ``out_dir``.

    Run it whenever new files lie in the ``requests_raw`` folder; the report
    counts the rows that each start stored, and the quarantine by reason."""
    stored = request_jobs.resume_ingest(spark, table_path(data_dir, "requests_raw"), out_dir)
    rejects = stream.read_stored(spark, f"{out_dir}/rejects", request_jobs.REJECTS_SCHEMA)
    return {"stored_by_start": {r["start"]: r["count"] for r in stored.groupBy("start").count().orderBy("start").collect()},
            "rejects": {r["reason"]: r["count"] for r in rejects.groupBy("reason").count().collect()}}


def classify_flows(spark: SparkSession, data_dir: str, out_dir: str, capture: str) -> dict:
    """Train the flow classifier on all captures but ``capture``, keep it in
    ``out_dir``/model, and classify the flows of ``capture`` as a stream.

    A later start with the same folder loads the kept model and classifies the flows that came since."""
    model_dir = f"{out_dir}/model"
    if not path_kind(spark, model_dir):
        model_jobs.train_flow_model(spark, data_dir, capture).write().save(model_dir)
    found = model_jobs.classify_arriving(spark, table_path(data_dir, "flows"), capture, model_dir, out_dir)
    return {"predicted": {r["predicted"]: r["count"] for r in found.groupBy("predicted").count().collect()}}


JOBS = {"activity": export_activity, "flows": export_flows, "requests": export_requests,
        "ingest": ingest_requests, "classify": classify_flows}


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str, **options) -> dict:
    return JOBS[job](spark, data_dir, out_dir, **options)
