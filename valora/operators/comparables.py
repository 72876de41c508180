"""Known prices of drugs that are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.text import normalize_ws


def ingredient_sets(ingredients: DataFrame) -> DataFrame:
    """The sorted set of each drug's normalized ingredient names: drug_id, ingredient_set. Drugs without a name are left out."""
    names = ingredients.select("drug_id", normalize_ws("active_ingredient").alias("name")).dropna().distinct()
    return names.groupBy("drug_id").agg(F.sort_array(F.collect_set("name")).alias("ingredient_set"))


def comparable_prices(drugs: DataFrame, priced: DataFrame, ingredients: DataFrame) -> DataFrame:
    """For each drug, the number and the lowest, median and highest price of drugs with equal ingredients and dosage form.

    Repeated rows of a drug count once, and only prices above 0 count. Prices are counted by value before they meet, so a
    very common set of ingredients costs no more than its different prices.
    """
    sets = ingredient_sets(ingredients)
    alike = ["ingredient_set", "dosage_form"]
    counts = (priced.where("price > 0 and dosage_form is not null").select("drug_id", "dosage_form", "price").dropDuplicates(["drug_id"])
              .join(sets, "drug_id").groupBy(*alike, "price").agg(F.count("*").alias("n")))
    known = counts.groupBy(*alike).agg(F.sum("n").alias("n_comparable"), F.min("price").alias("lowest_price"),
                                       F.percentile("price", 0.5, F.col("n")).alias("median_price"), F.max("price").alias("highest_price"))
    wanted = drugs.select("drug_id", "dosage_form").dropDuplicates(["drug_id"]).join(sets, "drug_id", "left")
    return wanted.join(known, alike, "left").select(
        "drug_id", F.coalesce("n_comparable", F.lit(0)).alias("n_comparable"), "lowest_price", "median_price", "highest_price")
