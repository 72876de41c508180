"""How far features have moved from the data that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.operators.numbering import with_running_total
from valora.session import ensure_checkpoint_dir

#: Numeric features are cut at the deciles of the training rows.
PARTS = 10
#: The least share that a bin counts with.
FLOOR = 0.0001


def value_counts(rows: DataFrame, numeric: list[str], categorical: list[str], count: str | None = None) -> DataFrame:
    """How many rows have each value of each feature: feature, number, text, n.

    One pass over the rows; the column ``count``, if any, tells how many rows each stands for.
    """
    cell = lambda c, number, text: F.struct(F.lit(c).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))
    cells = [cell(c, F.col(c), F.lit(None)) for c in numeric] + [cell(c, F.lit(None), F.col(c)) for c in categorical]
    n = F.lit(1) if count is None else F.col(count)
    return (rows.select(F.explode(F.array(*cells)).alias("cell"), n.alias("rows")).groupBy("cell.feature", "cell.number", "cell.text")
            .agg(F.sum("rows").alias("n")))


def feature_drift(training: DataFrame, current: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """The population stability index of each feature: feature, psi."""
    return drift_of_counts(value_counts(training, numeric, categorical), value_counts(current, numeric, categorical))


def drift_of_counts(training: DataFrame, current: DataFrame) -> DataFrame:
    """The population stability index of each feature in two tables of `value_counts`: feature, psi.

    A category's values are its bins, NULL among them. A numeric feature has a bin for NULL and one for each range
    between cuts, the upper cut included; a cut is the smallest training value with a tenth, two tenths, ... of the
    training values at or below it. Shares below `FLOOR` count as that much; bins without any row don't count.
    """
    ensure_checkpoint_dir(training.sparkSession)
    counts = (training.withColumn("side", F.lit("p")).unionByName(current.withColumn("side", F.lit("q")))
              .groupBy("feature", "number", "text").pivot("side", ["p", "q"]).agg(F.sum("n")).fillna(0, ["p", "q"])).checkpoint()
    known = with_running_total(counts.where("number is not null and p > 0").select("feature", "number", "p"), "feature", "number", "p", "upto")
    totals = known.groupBy(F.col("feature").alias("_feature")).agg(F.max("upto").alias("_all"))
    known = known.join(F.broadcast(totals), F.col("feature") == F.col("_feature"))  # a row for each feature
    cut = lambda i: F.min(F.when(F.col("upto") * PARTS >= F.col("_all") * i, F.col("number")))
    cuts = known.groupBy("feature").agg(F.array(*map(cut, range(1, PARTS))).alias("cuts"))
    binned = counts.join(F.broadcast(cuts), "feature", "left").withColumn(
        "bin", F.coalesce("text", F.when(F.col("number").isNotNull(), F.size(F.filter(F.coalesce("cuts", F.array()), lambda c: c < F.col("number"))))
                          .cast("string")))
    rows = counts.groupBy("feature").agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q"))
    bins = binned.groupBy("feature", "bin").agg(F.sum("p").alias("p"), F.sum("q").alias("q")).join(F.broadcast(rows), "feature")
    p, q = (F.greatest(F.try_divide(F.col(side), F.col(f"all_{side}")), F.lit(FLOOR)) for side in "pq")
    return bins.groupBy("feature").agg(F.sum((q - p) * F.ln(q / p)).alias("psi"))
