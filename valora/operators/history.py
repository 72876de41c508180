"""The versions of each drug, with the period in which each of them held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.operators.registry import FACT_VALUES
from valora.operators.validate import VALID_OPS

HISTORY_COLUMNS = ["drug_id", "valid_from", "valid_to", "update_id", *FACT_VALUES]


def drug_versions(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """All versions of every drug: the distinct facts first, then the row image of each upsert.

    A version holds from its update to the drug's next one, be it an upsert or a delete; the facts hold from ever
    (``valid_from`` is NULL), and a version without a later update holds still (``valid_to`` is NULL). Of updates of a
    drug at one moment the greatest ``update_id`` counts, redeliveries count once, and the order of arrival doesn't matter.

    Some drugs change all the time, so the next update is looked up within each day first, then among the drug's days.
    """
    image = F.struct("update_id", "op", *FACT_VALUES)
    counted = (updates.where(F.col("op").isin(*VALID_OPS)).groupBy("drug_id", "updated_at").agg(F.max(image).alias("image"))
               .select("drug_id", "updated_at", F.to_date("updated_at").alias("_day"), "image.*"))
    days = counted.groupBy("drug_id", "_day").agg(F.min("updated_at").alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy("drug_id").orderBy("_day"))
    next_update = F.lead("updated_at").over(Window.partitionBy("drug_id", "_day").orderBy("updated_at"))
    changed = (counted.withColumn("_next", next_update).join(days.withColumn("_later", next_day), ["drug_id", "_day"])
               .where("op = 'upsert'").withColumns({"valid_from": F.col("updated_at"), "valid_to": F.coalesce("_next", "_later")}))
    ends = days.groupBy("drug_id").agg(F.min("_first").alias("valid_to"))
    first = (facts.select("drug_id", *FACT_VALUES).distinct().join(ends, "drug_id", "left")
             .withColumns({"valid_from": F.lit(None).cast("timestamp_ntz"), "update_id": F.lit(None).cast("bigint")}))
    return first.select(HISTORY_COLUMNS).unionByName(changed.select(HISTORY_COLUMNS))
