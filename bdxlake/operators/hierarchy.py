"""Following party parent links all the way to the top.

Reports only ever look one hop up. Resolving the full chain is an iterative
join of the frontier against the party table, one hop per round; the loop
ends when no party is still climbing. Each path carries the ids it has
visited, so a cycle is detected on the first revisit rather than after a
fixed number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.session import materialize


def resolve_roots(parties: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(role, id, root_id, root_name, depth, status) for every party.

    status is 'ok' with the root reached, 'dangling' when a parent id names no
    party of the role (depth counts the links that led to existing parties),
    or 'cycle' when the path revisits a party; the last two have NULL roots.
    """
    nodes = parties.select("role", "id", "name", "parent_id").dropDuplicates(["role", "id"])
    step = nodes.select(
        "role", F.col("id").alias("_cur"), F.col("name").alias("_cur_name"), F.col("parent_id").alias("_next")
    )
    state = nodes.select(
        "role", "id",
        F.col("id").alias("_cur"), F.col("name").alias("_cur_name"), F.col("parent_id").alias("_next"),
        F.lit(0).alias("depth"), F.array("id").alias("_path"),
    )
    done = None
    rounds = 0
    while True:
        finished_root = state.where(F.col("_next").isNull()).select(
            "role", "id", F.col("_cur").alias("root_id"), F.col("_cur_name").alias("root_name"),
            "depth", F.lit("ok").alias("status"),
        )
        climbing = state.where(F.col("_next").isNotNull())
        cyc = climbing.where(F.array_contains("_path", F.col("_next")))
        finished_cycle = cyc.select(
            "role", "id", F.lit(None).cast("long").alias("root_id"), F.lit(None).cast("string").alias("root_name"),
            "depth", F.lit("cycle").alias("status"),
        )
        climbing = climbing.where(~F.array_contains("_path", F.col("_next")))
        moved = climbing.select("role", "id", F.col("_next").alias("_cur"), "depth", "_path").join(
            step, ["role", "_cur"], "left"
        )
        finished_dangling = moved.where(F.col("_cur_name").isNull()).select(
            "role", "id", F.lit(None).cast("long").alias("root_id"), F.lit(None).cast("string").alias("root_name"),
            "depth", F.lit("dangling").alias("status"),
        )
        state = moved.where(F.col("_cur_name").isNotNull()).select(
            "role", "id", "_cur", "_cur_name", "_next",
            (F.col("depth") + 1).alias("depth"), F.array_append("_path", F.col("_cur")).alias("_path"),
        )
        batch = finished_root.unionByName(finished_cycle).unionByName(finished_dangling)
        done = batch if done is None else done.unionByName(batch)
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = materialize(state)
            done = materialize(done)
        if state.isEmpty():
            break
    return done.select("role", "id", "root_id", "root_name", F.col("depth").cast("int").alias("depth"), "status")
