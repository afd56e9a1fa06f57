"""Live epoch metrics and early-stop alerts from a stream of batch results.

Batch-log rows arrive late, repeated and from restarted epochs.  A stateful
operator keyed by (run_id, epoch) keeps the highest attempt seen, the
fingerprints of its rows (so a repeat counts once whenever it arrives) and
running sums per split.  When a higher attempt arrives the lower attempt's
figures are replaced, in both splits; a split that disappears is retracted
with a tombstone.  Nothing is dropped for lateness.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from seqframe.plans.training_logs import METRIC_COLUMNS, summarize_runs
from seqframe.streaming import sink

METRICS_SCHEMA = (
    "run_id long, epoch int, split string, n_batches long, n_samples long, loss double, "
    "weighted_loss double, accuracy double, deleted boolean"
)
# The stateful step also reports which figures are NaN: Arrow would read a
# pandas NaN as null, so NaN travels as a flag and is restored in Spark.
_STATE_OUT_SCHEMA = METRICS_SCHEMA + ", loss_nan boolean, weighted_nan boolean, accuracy_nan boolean"
ALERT_SCHEMA = "run_id long, stop_epoch int, best_acc double, best_epoch int, deleted boolean"
_LOG_COLUMNS = ["run_id", "epoch", "split", "batch_idx", "loss", "num_correct", "n_samples", "attempt", "logged_at"]


def _fingerprint(row) -> str:
    return "|".join(repr(row[c]) for c in _LOG_COLUMNS + ["loss_null", "correct_null"])


def _empty_sums() -> dict:
    return {"nb": 0, "ns": 0, "ls": 0.0, "lc": 0, "wn": 0.0, "wd": 0, "cs": 0.0, "cd": 0, "cn": 0}


def _add(s: dict, loss, n: int, correct) -> None:
    s["nb"] += 1
    s["ns"] += n
    if loss is not None:
        s["ls"] += loss
        s["lc"] += 1
        s["wn"] += loss * n
        s["wd"] += n
    if correct is not None:
        s["cs"] += correct
        s["cd"] += n
        s["cn"] += 1


def _figures(s: dict) -> tuple:
    loss = s["ls"] / s["lc"] if s["lc"] else None
    weighted = s["wn"] / s["wd"] if s["wd"] else None
    acc = 100.0 * s["cs"] / s["cd"] if s["cn"] and s["cd"] else None
    return s["nb"], s["ns"], loss, weighted, acc


def _update_epoch(key, batches, state):
    run_id, epoch = int(key[0]), int(key[1])
    if state.exists:
        st = json.loads(state.get[0])
    else:
        st = {"attempt": None, "seen": [], "splits": {}, "emitted": []}
    seen = set(st["seen"])
    for pdf in batches:
        for row in pdf.to_dict("records"):
            a = int(row["attempt"])
            if st["attempt"] is None or a > st["attempt"]:
                st["attempt"], st["splits"] = a, {}
                seen = set()
            if a < st["attempt"]:
                continue
            fp = _fingerprint(row)
            if fp in seen:
                continue
            seen.add(fp)
            # Arrow hands nulls to pandas as NaN, so nulls travel as flags.
            loss = None if row["loss_null"] else float(row["loss"])
            correct = None if row["correct_null"] else float(row["num_correct"])
            _add(st["splits"].setdefault(row["split"], _empty_sums()), loss, int(row["n_samples"]), correct)
    st["seen"] = sorted(seen)
    out = []
    for split, sums in st["splits"].items():
        figs = _figures(sums)
        nan = [v is not None and v != v for v in figs[2:]]
        out.append((run_id, epoch, split, *figs, False, *nan))
    for split in st["emitted"]:
        if split not in st["splits"]:
            out.append((run_id, epoch, split, 0, 0, None, None, None, True, False, False, False))
    st["emitted"] = sorted(st["splits"])
    state.update((json.dumps(st),))
    yield pd.DataFrame(out, columns=[c.split()[0] for c in _STATE_OUT_SCHEMA.split(", ")])


def epoch_metric_updates(stream: DataFrame) -> DataFrame:
    """Stateful per-(run_id, epoch) metric updates of a batch-log stream."""
    rows = stream.select(
        *_LOG_COLUMNS, F.col("loss").isNull().alias("loss_null"), F.col("num_correct").isNull().alias("correct_null")
    )
    updates = rows.groupBy("run_id", "epoch").applyInPandasWithState(
        _update_epoch, _STATE_OUT_SCHEMA, "blob string", "update", GroupStateTimeout.NoTimeout
    )
    nan = F.lit(float("nan"))
    return updates.select(
        "run_id", "epoch", "split", "n_batches", "n_samples",
        F.when(F.col("loss_nan"), nan).otherwise(F.col("loss")).alias("loss"),
        F.when(F.col("weighted_nan"), nan).otherwise(F.col("weighted_loss")).alias("weighted_loss"),
        F.when(F.col("accuracy_nan"), nan).otherwise(F.col("accuracy")).alias("accuracy"),
        "deleted",
    )


def start_epoch_metrics(stream: DataFrame, metrics_dir: str, checkpoint_dir: str,
                        runs: DataFrame | None = None, alerts_dir: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert live epoch metrics into `metrics_dir`; with `runs` and
    `alerts_dir`, also keep one early-stop alert per run up to date."""
    spark = stream.sparkSession

    def handle(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        sink.write_batch(updates, metrics_dir, batch_id)
        if runs is not None and alerts_dir is not None:
            touched = updates.select("run_id").distinct()
            history = read_epoch_metrics(spark, metrics_dir).join(touched, "run_id")
            summary = summarize_runs(history, runs).join(touched, "run_id")
            alerts = touched.join(summary, "run_id", "left").select(
                "run_id", "stop_epoch", "best_acc", "best_epoch", F.col("stop_epoch").isNull().alias("deleted")
            )
            stored = sink.latest(sink.read_batches(spark, alerts_dir, ALERT_SCHEMA, before=batch_id), ["run_id"])
            columns = ["run_id", "stop_epoch", "best_acc", "best_epoch"]
            # Raised once: an alert that stands already isn't written again.
            news = alerts.where("not deleted").select(*columns).exceptAll(stored.select(*columns)).withColumn("deleted", F.lit(False))
            gone = alerts.where("deleted").join(stored.select("run_id"), "run_id", "left_semi")
            sink.write_batch(news.unionByName(gone), alerts_dir, batch_id)
        updates.unpersist()

    return (
        epoch_metric_updates(stream).writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_epoch_metrics(spark: SparkSession, metrics_dir: str) -> DataFrame:
    rows = sink.read_batches(spark, metrics_dir, METRICS_SCHEMA)
    return sink.latest(rows, ["run_id", "epoch", "split"]).select(*METRIC_COLUMNS)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return sink.latest(sink.read_batches(spark, alerts_dir, ALERT_SCHEMA), ["run_id"])
