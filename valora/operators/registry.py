"""The drug registry: drug facts with the change feed merged in.

Per drug the update with the greatest ``(updated_at, update_id)`` wins,
whatever the arrival order. A winning delete removes the drug; a winning
upsert replaces every fact column with its row image, NULLs included.

The registry *state* keeps, besides the fact columns, the version of the
change that produced each row (``last_update_id``, ``last_updated_at``) and
tombstones of deleted drugs (``is_deleted``). With those, merging batches of
the feed in any split and any order, or merging a batch again, gives the same
state: the merge is commutative and idempotent.

The winner per drug is found with ``max(struct(updated_at, update_id, ...))``,
an aggregate that combines partially on the map side, so a hot drug with a
large share of the feed is never collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.operators.validate import VALID_OPS
from valora.spec import FACT_COLUMNS

FACT_VALUES = [c for c in FACT_COLUMNS if c != "drug_id"]
STATE_COLUMNS = FACT_COLUMNS + ["last_update_id", "last_updated_at", "is_deleted"]
REGISTRY_COLUMNS = FACT_COLUMNS + ["last_update_id"]


def initial_state(facts: DataFrame) -> DataFrame:
    """Registry state of the distinct facts, untouched by any update."""
    return facts.select(*FACT_COLUMNS).distinct().select(
        *FACT_COLUMNS,
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_updated_at"),
        F.lit(False).alias("is_deleted"),
    )


def newest_changes(updates: DataFrame) -> DataFrame:
    """One row per drug: its latest applicable update, with the feed's columns that the registry needs.

    Redeliveries need no separate pass: equal copies tie on the whole struct.
    Rows whose op is neither upsert nor delete cannot be applied and are ignored.
    """
    applicable = updates.where(F.col("op").isin(*VALID_OPS))
    version = F.struct(
        F.col("updated_at").alias("updated_at"),
        F.col("update_id").alias("update_id"),
        F.col("op").alias("op"),
        *[F.col(c).alias(c) for c in FACT_VALUES],
    )
    return applicable.groupBy("drug_id").agg(F.max(version).alias("w")).select("drug_id", "w.*")


def winning_updates(updates: DataFrame) -> DataFrame:
    """The latest applicable update of each drug, as state rows."""
    return newest_changes(updates).select(
        "drug_id",
        *FACT_VALUES,
        F.col("update_id").alias("last_update_id"),
        F.col("updated_at").alias("last_updated_at"),
        (F.col("op") == "delete").alias("is_deleted"),
    )


def merge_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of the feed into a registry state; the newer version of each drug wins.

    Rows of the state without an update version (the original facts) lose to
    any update. The merge is a full outer join on ``drug_id``, one shuffle.
    """
    win = winning_updates(updates)
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS])
    u = win.select(*[F.col(c).alias(f"u_{c}") for c in STATE_COLUMNS])
    j = s.join(u, s["s_drug_id"] == u["u_drug_id"], "full_outer")
    s_ver = F.struct(F.col("s_last_updated_at"), F.col("s_last_update_id"))
    u_ver = F.struct(F.col("u_last_updated_at"), F.col("u_last_update_id"))
    take_update = F.col("u_drug_id").isNotNull() & (
        F.col("s_drug_id").isNull() | F.col("s_last_update_id").isNull() | (u_ver > s_ver)
    )
    return j.select(*[
        F.when(take_update, F.col(f"u_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
        for c in STATE_COLUMNS
    ])


def visible(state: DataFrame) -> DataFrame:
    """The registry as users see it: drugs not deleted, without version bookkeeping."""
    return state.where(~F.col("is_deleted")).select(*REGISTRY_COLUMNS)


def apply_updates(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """The registry after merging the whole feed into the distinct facts."""
    return visible(merge_state(initial_state(facts), updates))


def registry_as_of(facts: DataFrame, updates: DataFrame, moment: dt.datetime) -> DataFrame:
    """The registry as known at ``moment``: only updates that had arrived by then count."""
    t = F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return apply_updates(facts, updates.where(F.col("arrived_at") <= t))
