"""Analytics over the job-run status log and the failure notifications.

Run-level questions first reduce the log to each run's latest observation with a
max over a struct (a partial aggregation, so a run observed many times never
gathers in one place), then aggregate per job or per batch date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.alerts import decode
from tripflow.functions.trips import epoch_micros, strip_ws
from tripflow.operators.zones import bounded_broadcast
from tripflow.session import checkpoint_root
from tripflow.rules import DAILY_LOAD_JOB, FAILED_STATES, TERMINAL_STATES, UNFINISHED_STATES

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))

RECOVERED_TEXT = "Retried Glue job succeeded."
FAILED_TEXT = "Retried Glue job also failed. Manual intervention required."
RUN_LINE = "JobRunId: %s, Final Status: %s"


def latest_observation(runs: DataFrame) -> DataFrame:
    """One row per run_id: its observation with the greatest observed_at."""
    rest = [c for c in runs.columns if c not in ("run_id", "observed_at")]
    best = runs.groupBy("run_id").agg(F.max(F.struct("observed_at", *rest)).alias("_o"))
    return best.select(*[F.col("run_id") if c == "run_id" else F.col(f"_o.{c}").alias(c) for c in runs.columns])


def latest_run(runs: DataFrame) -> DataFrame:
    """Each job's most recent run (greatest started_on, ties to greatest run_id),
    its current state and whether it is still RUNNING."""
    cur = latest_observation(runs)
    best = cur.groupBy("job_name").agg(F.max(F.struct("started_on", "run_id", "state")).alias("_r"))
    return best.select("job_name", F.col("_r.run_id").alias("run_id"), F.col("_r.state").alias("state"),
                       (F.col("_r.state") == "RUNNING").alias("is_running"))


def latest_run_single_pass(runs: DataFrame) -> DataFrame:
    """`latest_run` as one aggregation per job, valid on a stream.

    Ordering observations by (started_on, run_id, observed_at) puts the latest
    observation of the latest run last, given that a run keeps its start time.
    """
    best = runs.groupBy("job_name").agg(F.max(F.struct("started_on", "run_id", "observed_at", "state")).alias("_r"))
    return best.select("job_name", F.col("_r.run_id").alias("run_id"), F.col("_r.state").alias("state"),
                       (F.col("_r.state") == "RUNNING").alias("is_running"))


def retry_outcomes(runs: DataFrame, timeout_s: int = 600) -> DataFrame:
    """Each retry run (attempt 1) classified recovered, needs_intervention or pending.

    A run not in a terminal state counts as TIMEOUT once it was seen at least
    `timeout_s` seconds after its start, and as pending before that.
    """
    cur = latest_observation(runs.where(F.col("attempt") == 1))
    age_us = epoch_micros(F.col("observed_at")) - epoch_micros(F.col("started_on"))
    final = (F.when(F.col("state").isin(*TERMINAL_STATES), F.col("state"))
             .when(age_us >= timeout_s * 1_000_000, F.lit("TIMEOUT"))
             .otherwise(F.col("state")))
    out = cur.select("job_name", "run_id", final.alias("final_state"))
    outcome = (F.when(F.col("final_state") == "SUCCEEDED", F.lit("recovered"))
               .when(F.col("final_state").isin("FAILED", "STOPPED", "TIMEOUT"), F.lit("needs_intervention"))
               .otherwise(F.lit("pending")))
    line = F.format_string(RUN_LINE, F.col("run_id"), F.col("final_state"))
    message = (F.when(F.col("outcome") == "recovered", F.concat(F.lit(RECOVERED_TEXT + "\n"), line))
               .when(F.col("outcome") == "needs_intervention", F.concat(F.lit(FAILED_TEXT + "\n"), line)))
    return out.withColumn("outcome", outcome).withColumn("message", message)


def job_run_stats(runs: DataFrame) -> DataFrame:
    """Per job: runs by final state, retries, success rate and median run time."""
    cur = latest_observation(runs)
    st = F.col("state")
    return (cur.groupBy("job_name")
            .agg(_n().alias("runs"), F.count_if(st == "SUCCEEDED").alias("succeeded"),
                 F.count_if(st.isin(*FAILED_STATES)).alias("failed"),
                 F.count_if(st.isin(*UNFINISHED_STATES)).alias("unfinished"),
                 F.count_if(F.col("attempt") == 1).alias("retries"),
                 F.median("execution_time_s").alias("median_execution_s"))
            .withColumn("success_rate", F.try_divide(F.col("succeeded"), F.col("succeeded") + F.col("failed")))
            .select("job_name", "runs", "succeeded", "failed", "unfinished", "retries", "success_rate",
                    F.col("median_execution_s").cast("double")))


def _ranged(df: DataFrame, order: list[str]) -> DataFrame:
    """`df` range-partitioned on `order`, each row tagged with its range id (`_pid`,
    ascending with the key) and checkpointed to the shared checkpoint folder.

    Ranges split even one hot key value over several partitions when `order`
    ends in a unique column.  The checkpoint fixes the ids: a re-run stage would
    otherwise sample new range bounds from rows arriving in another order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    return df.repartitionByRange(parts, *order).select(F.spark_partition_id().alias("_pid"), "*").checkpoint()


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Per job, the longest run of consecutive finished runs that did not succeed.

    Gaps and islands: the number of successes before a run, in start order,
    numbers the streaks, which are then measured with partial aggregations.
    That count is an ordered scan, so a busy job or hour is never sorted in one
    task: the runs are range-partitioned on (job, start, run id), counted within
    each range, and offset by the job's successes in earlier ranges, taken from a
    table of one row per (job, range), at most one per range plus one per job.
    """
    cur = latest_observation(runs).where(~F.col("state").isin(*UNFINISHED_STATES))
    success = F.when(F.col("state") == "SUCCEEDED", 1).otherwise(0)
    order = ["job_name", "started_on", "run_id"]
    cur = _ranged(cur, order)
    within = (Window.partitionBy("_pid", "job_name").orderBy(*order[1:])
              .rowsBetween(Window.unboundedPreceding, 0))
    cur = cur.withColumn("_local", F.sum(success).over(within))
    earlier = Window.partitionBy("job_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cur.groupBy("job_name", "_pid").agg(F.sum(success).alias("_s"))
               .select(F.col("job_name").alias("_job"), F.col("_pid").alias("_range"),
                       F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_offset")))
    same = F.col("job_name").eqNullSafe(F.col("_job")) & (F.col("_pid") == F.col("_range"))
    cur = (cur.join(bounded_broadcast(offsets), same)
           .withColumn("_island", F.col("_offset") + F.col("_local")))
    streaks = (cur.where(F.col("state") != "SUCCEEDED").groupBy("job_name", "_island")
               .agg(_n().alias("len"), F.min(F.struct("started_on", "run_id")).alias("_first"),
                    F.max(F.struct("started_on", "run_id")).alias("_last")))
    best = (streaks.groupBy("job_name")
            .agg(F.max(F.struct(F.col("len"), -F.col("_island"), F.col("_first.started_on").alias("s"),
                                F.col("_last.started_on").alias("e"))).alias("_b")))
    jobs = cur.select("job_name").distinct()
    return (jobs.join(best, "job_name", "left")
            .select("job_name", F.coalesce(F.col("_b.len"), F.lit(0)).cast("bigint").alias("longest_streak"),
                    F.col("_b.s").alias("streak_start"), F.col("_b.e").alias("streak_end")))


def daily_load_status(runs: DataFrame, job_name: str = DAILY_LOAD_JOB) -> DataFrame:
    """Per batch date of the daily load: attempts, first and last state, and
    whether a retry ran, the load succeeded, and a retry recovered it."""
    cur = latest_observation(runs.where(F.col("job_name") == job_name))
    out = (cur.groupBy("run_date")
           .agg(_n().alias("attempts"), F.min(F.struct("started_on", "run_id", "state")).alias("_f"),
                F.max(F.struct("started_on", "run_id", "state")).alias("_l"),
                F.max(F.col("attempt") == 1).alias("retried"),
                F.max(F.col("state") == "SUCCEEDED").alias("loaded")))
    return out.select("run_date", "attempts", F.col("_f.state").alias("first_state"),
                      F.col("_l.state").alias("last_state"), "retried", "loaded",
                      (F.col("retried") & F.col("loaded") & (F.col("_f.state") != "SUCCEEDED")).alias("recovered"))


def error_class(message: Column) -> Column:
    """The first line of an error message, without outer white space."""
    return strip_ws(F.regexp_extract(message, r"^([^\r\n]*)", 1))


def error_classes(runs: DataFrame) -> DataFrame:
    """Failed runs per job and error class, with first and last start time."""
    cur = latest_observation(runs).where(F.col("error_message").isNotNull())
    return (cur.groupBy("job_name", error_class(F.col("error_message")).alias("error_class"))
            .agg(F.count_distinct("run_id").alias("runs"), F.min("started_on").alias("first_seen"),
                 F.max("started_on").alias("last_seen")))


def decode_alerts(alerts: DataFrame, column: str = "envelope") -> DataFrame:
    """Each notification with its alarm name, failure reason and parse status."""
    return decode(alerts, column).select("alert_id", "received_at", "message_id", "alarm_name", "reason", "status")


def alert_summary_daily(decoded: DataFrame) -> DataFrame:
    """Deliveries and distinct messages per day, alarm name, reason and status."""
    return (decoded.groupBy(F.to_date("received_at").alias("alert_date"), "alarm_name", "reason", "status")
            .agg(_n().alias("deliveries"), F.count_distinct("message_id").alias("messages")))


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """The earliest delivery of each message (ties to lower alert_id) and its delivery count."""
    return (alerts.groupBy("message_id")
            .agg(F.min(F.struct("received_at", "alert_id")).alias("_e"), _n().alias("deliveries"))
            .select("message_id", F.col("_e.alert_id").alias("alert_id"),
                    F.col("_e.received_at").alias("received_at"), "deliveries"))


def run_before(alerts: DataFrame, runs: DataFrame, fields: list[str]) -> DataFrame:
    """`alerts` with `run`, a struct of the run started last at or before `received_at`, or NULL.

    `run` holds `started_on`, `run_id` (ties go to the greatest) and `fields`.

    An as-of join as a distributed ordered scan, with no pairs and no group
    gathered in one place: alerts and runs are range-partitioned together on
    (time, runs first, run_id, alert_id), so one busy instant or day spreads over
    several partitions, and each row keeps the id of its range.  Within a range a
    running max over the rows so far gives each alert the latest run before it;
    the latest run of all earlier ranges (one row per range id, so the table is
    bounded by the partition count and broadcast) fills alerts whose range holds
    no earlier run.  An alert without an arrival time sorts ahead of every run,
    so it matches none.
    """
    spark = alerts.sparkSession
    own = F.struct("started_on", "run_id", *fields)
    runs = runs.where(F.col("started_on").isNotNull()).select(
        F.col("started_on").alias("_t"), F.lit(0).alias("_kind"), F.col("run_id").alias("_tie"), own.alias("_run"))
    alerts = alerts.select(F.col("received_at").alias("_t"), F.lit(1).alias("_kind"),
                           F.col("alert_id").cast("string").alias("_tie"), F.struct(*alerts.columns).alias("_alert"))
    order = ["_t", "_kind", "_tie"]
    ranged = _ranged(runs.unionByName(alerts, allowMissingColumns=True), order)
    so_far = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.withColumn("_own", F.max("_run").over(so_far)).where(F.col("_kind") == 1)
    closing = ranged.groupBy("_pid").agg(F.max("_run").alias("_last"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pids = spark.range(int(spark.conf.get("spark.sql.shuffle.partitions"))).select(F.col("id").cast("int").alias("_pid"))
    carry = pids.join(closing, "_pid", "left").select("_pid", F.max("_last").over(earlier).alias("_carry"))
    return filled.join(F.broadcast(carry), "_pid", "left").select("_alert.*", F.coalesce("_own", "_carry").alias("run"))


def alert_run_match(decoded: DataFrame, runs: DataFrame, prefix: str = "trip-etl",
                    job_name: str = DAILY_LOAD_JOB) -> DataFrame:
    """Attach each matching alert to the run most recently started at or before it (see `run_before`)."""
    alerts = decoded.where(F.col("alarm_name").startswith(prefix)).select(
        F.col("alert_id").cast("bigint"), "alarm_name", "received_at")
    matched = run_before(alerts, latest_observation(runs.where(F.col("job_name") == job_name)), ["state"])
    micros = epoch_micros(F.col("received_at")) - epoch_micros(F.col("run.started_on"))
    return matched.select("alert_id", "alarm_name", F.col("run.run_id").alias("run_id"),
                          F.col("run.state").alias("run_state"), F.floor(micros / 1_000_000).cast("bigint").alias("lag_s"))
