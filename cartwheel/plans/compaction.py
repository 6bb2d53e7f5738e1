"""Folding superseded copies out of a history that keeps the rows of every run.

A path is closed when all its runs began longer ago than any replay comes.  Of a
closed path only the rows of its last committed run count, so the others can go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.warehouse import Warehouse

REPLAY_DAYS = 7
TABLE = "load_history"


def _paths(runs: DataFrame, replay_days: int) -> DataFrame:
    """``path``, whether it is ``closed``, and the id of its ``last`` committed run, if any."""
    newest = runs.agg(F.max("started_at")).first()[0]
    committed = F.when(F.col("committed_at").isNotNull(), F.struct("committed_at", "run_id"))
    closed = F.max("started_at") < F.lit(newest) - F.make_dt_interval(F.lit(replay_days))
    return runs.groupBy("path").agg(closed.alias("closed"), F.max(committed)["run_id"].alias("last"))


def compacted(history: DataFrame, runs: DataFrame, replay_days: int = REPLAY_DAYS) -> DataFrame:
    """``history`` without superseded rows of closed paths, and the ``day`` that open runs began (NULL: closed).

    ``runs`` tells the attempts to load each ``path``; rows of runs that it doesn't know stay.
    """
    known = runs.join(_paths(runs, replay_days), "path").select(
        "run_id", F.when(~F.col("closed"), F.to_date("started_at")).alias("day"), (F.col("closed") & ~F.col("run_id").eqNullSafe(F.col("last"))).alias("gone")
    )
    return history.join(known, "run_id", "left").where("gone IS NULL OR NOT gone").select(*history.columns, "day")


def compact(wh: Warehouse, history: DataFrame, runs: DataFrame, replay_days: int = REPLAY_DAYS) -> DataFrame:
    """Publish the compacted history as a new snapshot and return it.

    Closed paths share one partition however many runs they had, and open ones
    have a partition for each day of the replay window.
    """
    snapshot = wh.publish_currents({TABLE: compacted(history, runs, replay_days)}, ("day",))[TABLE]
    return wh.spark.read.parquet(snapshot).select(*history.columns)
