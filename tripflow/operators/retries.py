"""What happened after a run failed: its retries, how long they took, and which alerts start one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import epoch_micros
from tripflow.operators.runlog import latest_observation, run_before
from tripflow.rules import DAILY_LOAD_JOB, FAILED_STATES, UNFINISHED_STATES
from tripflow.session import checkpoint_root

#: Seconds to wait before a failed run is retried.
RETRY_DELAY_S = 60


def _seconds_between(start: str, end: str):
    return (epoch_micros(F.col(end)) - epoch_micros(F.col(start))) / 1_000_000


def first_tries(attempts: DataFrame) -> DataFrame:
    """Every retry (`attempt_id`) with the first try it goes back to (`first_id`), over any number of retries.

    Each round, a run that points at another retry points on to where that one points, so the
    number of rounds is the logarithm of the longest chain.  Retries whose chain leads to a
    missing run, or round in a circle, are left out.
    """
    checkpoint_root(attempts.sparkSession)
    up = attempts.select(F.col("attempt_id").alias("up"), F.col("retry_of").isNull().alias("found"))
    hops = attempts.where("retry_of IS NOT NULL").select("attempt_id", F.col("retry_of").alias("up")).join(up, "up").checkpoint()
    for _ in range(hops.count().bit_length()):
        waiting = hops.where("NOT found")
        if waiting.isEmpty():
            break
        further = hops.select(F.col("attempt_id").alias("up"), F.col("up").alias("next"), "found")
        moved = waiting.drop("found").join(further, "up").select("attempt_id", F.col("next").alias("up"), "found")
        hops = hops.where("found").unionByName(moved).checkpoint()
    return hops.where("found").select("attempt_id", F.col("up").alias("first_id"))


def failure_incidents(attempts: DataFrame) -> DataFrame:
    """One row per first try that failed: its retries of any depth, how it ended and how long recovery took.

    outcome is not_retried, recovered (some retry succeeded), pending (some still runs) or
    needs_intervention; over_limit tells that more than the one allowed retry ran.  Copies of a
    run count once.
    """
    attempts = attempts.dropDuplicates(["attempt_id"])
    state, done = F.col("state"), F.col("state") == "SUCCEEDED"
    retries = (
        first_tries(attempts).join(attempts.select("attempt_id", "state", "completed_on"), "attempt_id")
        .groupBy(F.col("first_id").alias("attempt_id")).agg(
            F.count("*").alias("retries"), F.max(done).alias("recovered"), F.max(state.isin(*UNFINISHED_STATES)).alias("open"),
            F.min(F.when(done, F.col("completed_on"))).alias("recovered_at")))
    outcome = (F.when(F.col("retries") == 0, "not_retried").when(F.col("recovered"), "recovered")
               .when(F.col("open"), "pending").otherwise("needs_intervention"))
    failed = attempts.where(F.col("retry_of").isNull() & state.isin(*FAILED_STATES))
    return (
        failed.select("attempt_id", "job_name", "run_date", F.col("completed_on").alias("failed_at"))
        .join(retries, "attempt_id", "left").withColumn("retries", F.coalesce("retries", F.lit(0)).cast("bigint"))
        .select("attempt_id", "job_name", "run_date", "failed_at", "retries", (F.col("retries") > 1).alias("over_limit"),
                outcome.alias("outcome"), "recovered_at", _seconds_between("failed_at", "recovered_at").alias("recovery_s")))


def retry_delay_profile(attempts: DataFrame, delay_s: float = RETRY_DELAY_S) -> DataFrame:
    """Per job, seconds between the end of a failed run and the start of its first retry.

    `early` counts retries that didn't wait for `delay_s`.  Failed runs without an end are left
    out; a failed retry counts like any failed run.
    """
    attempts = attempts.dropDuplicates(["attempt_id"])
    failed = attempts.where(F.col("state").isin(*FAILED_STATES) & F.col("completed_on").isNotNull())
    retried = (attempts.where("retry_of IS NOT NULL").groupBy(F.col("retry_of").alias("attempt_id"))
               .agg(F.min("started_on").alias("retried_on")))
    delays = failed.join(retried, "attempt_id", "left").withColumn("delay", _seconds_between("completed_on", "retried_on"))
    return delays.groupBy("job_name").agg(
        F.count("*").alias("failed_runs"), F.count("delay").alias("retried"), F.count_if(F.col("delay") < delay_s).alias("early"),
        F.min("delay").alias("min_delay_s"), F.median("delay").alias("median_delay_s"), F.max("delay").alias("max_delay_s"))


def retry_decisions(decoded: DataFrame, runs: DataFrame, job_name: str = DAILY_LOAD_JOB) -> DataFrame:
    """For each decoded alert, whether it starts a retry of the job, and if not, why.

    Looks at the run started last when the alert came in.  error: the alert can't be read, or
    there was no run; running: that run had not ended; limit_reached: it was a retry itself, and
    only one is allowed; else retry, even if the run had succeeded.
    """
    runs = latest_observation(runs.where(F.col("job_name") == job_name))
    last = run_before(decoded, runs, ["state", "completed_on", "attempt"])
    run = F.col("run")
    under_way = F.coalesce(run["completed_on"] > F.col("received_at"), F.lit(False)) | (run["state"] == "RUNNING")
    decision = (F.when(F.col("status").isin("bad_envelope", "non_object") | run.isNull(), "error")
                .when(under_way, "running").when(run["attempt"] >= 1, "limit_reached").otherwise("retry"))
    return last.select("alert_id", "received_at", run["run_id"].alias("last_run_id"), decision.alias("decision"))
