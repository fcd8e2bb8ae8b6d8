"""Fetching player profiles with retries, and the dated history of what they said."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.dedup import keep_first
from tripmart.session import job
from tripmart.sinks.files import store_table
from tripmart.sinks.versions import replace_table
from tripmart.sources.api import Fetcher, replay_profile_fetcher
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder

PROFILE = "name string, country string, followers bigint, status string"
TRACKED = ["name", "country", "status"]


def _found() -> Column:
    """True for status 200 with a JSON object as body."""
    return F.coalesce((F.col("status") == 200) & F.json_object_keys("body").isNotNull(), F.lit(False))


def _gone() -> Column:
    return F.coalesce(F.col("status") == 404, F.lit(False))


def fetch_profiles(players: DataFrame, fetch: Fetcher, retries: int = 3) -> DataFrame:
    """Request every listed player's profile, at most ``1 + retries`` times each.

    ``players`` has one row per ``(run, player_id)``.  Each round asks only
    for the players still open, and its answers are stored, so no request is
    repeated when an executor is lost.  A player who never gets a usable
    answer ends as 'failed' and does not stop the run.
    """
    spark, rounds, pending = players.sparkSession, [], players
    for attempt in range(1, retries + 2):
        asked = fetch(pending.withColumn("attempt", F.lit(attempt)))
        outcome = F.when(_found(), "loaded").when(_gone(), "not_found").otherwise("failed")
        answers = store_table(spark, asked.withColumn("outcome", outcome), "profile_answers")
        rounds.append(answers if attempt > retries else answers.where("outcome <> 'failed'"))
        pending = answers.where("outcome = 'failed'").select(players.columns)
    profile = F.from_json(F.when(F.col("outcome") == "loaded", F.col("body")), PROFILE)
    return reduce(DataFrame.unionByName, rounds).withColumn("_p", profile).select(
        "run", "player_id", "outcome", F.col("attempt").alias("attempts"), F.col("status").alias("last_status"), "_p.name",
        "_p.country", "_p.followers", F.col("_p.status").alias("profile_status"))


def observations(fetches: DataFrame) -> DataFrame:
    """What each usable fetch says about a player; of several at one time, the one with the largest fetch id."""
    usable = fetches.where(_found() | _gone()).select("player_id", "fetched_at", "fetch_id", "status", "body")
    latest = keep_first(usable, ["player_id", "fetched_at"], [("fetch_id", False)])
    profile = F.from_json(F.when(~_gone(), F.col("body")), PROFILE)
    return latest.withColumn("_p", profile).select("player_id", "fetched_at", "fetch_id", _gone().alias("gone"),
                                                   *[f"_p.{c}" for c in TRACKED])


def profile_history(seen: DataFrame) -> DataFrame:
    """One row per longest stretch of equal name, country and status, unbroken by a removed profile."""
    seen = keep_first(seen, ["player_id", "fetched_at"], [("fetch_id", False)])
    in_time = Window.partitionBy("player_id").orderBy("fetched_at")
    state = F.struct("gone", *TRACKED)
    changes = seen.withColumn("_before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("_before")))
    ended = F.lead("fetched_at").over(in_time)
    return (changes.withColumn("valid_to", ended).where(~F.col("gone"))
            .select("player_id", F.col("fetched_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *TRACKED))


def update_history(spark: SparkSession, log_path: str, history_path: str, fetches: DataFrame, run: int) -> DataFrame:
    """Add one fetch run to the log of observations and bring the stored history up to date.

    The log keeps every run's observations, without bodies, under the run's
    own folder: repeating a run replaces it, and a run that arrives late
    still ends up in its place in time.
    """
    observations(fetches).write.mode("overwrite").parquet(f"{log_path}/run={run}")
    return replace_table(spark, profile_history(spark.read.parquet(log_path).drop("run")), history_path)


@job
def player_profiles_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every listed player's profile in each run, and store who was loaded, missing or failed."""
    recorded = read_table(spark, root, "profile_fetches")
    players = recorded.select("run", "player_id").distinct()
    return store_table(spark, fetch_profiles(players, replay_profile_fetcher(recorded)), "fetched_profiles")


@job
def player_profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The dated history of each player's name, country and status, updated after every fetch run."""
    recorded = read_table(spark, root, "profile_fetches")
    log, path = new_folder(spark, "profile_log"), new_folder(spark, "profile_history")
    history = profile_history(observations(recorded.limit(0)))
    for (run,) in recorded.select("run").distinct().orderBy("run").collect():
        history = update_history(spark, log, path, recorded.where(F.col("run") == run), run)
    return history
