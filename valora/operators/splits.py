"""Seeded splits by key hash: holdout, nested validation and repeated k-fold.

``randomSplit`` picks different rows when the partitioning changes; hashing
the key does not, and every joined row of a drug shares its drug's part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.hashing import split_hash, unit_interval

DEFAULT_SEED = 120
FOLD_SEED_BASE = 42


def is_test(key: str = "drug_id", seed: int = DEFAULT_SEED, test_share: float = 0.2) -> Column:
    return unit_interval(seed, "test", key) < F.lit(test_share)


def is_valid(key: str = "drug_id", seed: int = DEFAULT_SEED, valid_share: float = 0.2) -> Column:
    return unit_interval(seed, "valid", key) < F.lit(valid_share)


def holdout_split(df: DataFrame, key: str = "drug_id", seed: int = DEFAULT_SEED,
                  test_share: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' when h(seed|test|key)/2^32 < test_share, else 'train'."""
    return df.withColumn("split", F.when(is_test(key, seed, test_share), "test").otherwise("train"))


def validation_split(df: DataFrame, key: str = "drug_id", seed: int = DEFAULT_SEED,
                     test_share: float = 0.2, valid_share: float = 0.2) -> DataFrame:
    """Add ``split`` in {'test', 'valid', 'fit'} (64/16/20 with the default shares)."""
    return df.withColumn(
        "split",
        F.when(is_test(key, seed, test_share), "test")
        .when(is_valid(key, seed, valid_share), "valid")
        .otherwise("fit"),
    )


def fold_of(key: str, repeat: int, nfold: int) -> Column:
    """Fold of a key in a repeat: h((42 + repeat)|fold|key) mod nfold."""
    return F.pmod(split_hash(FOLD_SEED_BASE + repeat, "fold", key), F.lit(nfold)).cast("int")


def kfold_assign(df: DataFrame, key: str = "drug_id", nfold: int = 5, repeats: int = 1) -> DataFrame:
    """One row per input row and repeat, with ``repeat`` and ``fold``."""
    reps = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")
    with_rep = df.select("*", reps)
    folds = F.lit(None).cast("int")
    for r in range(repeats):
        folds = F.when(F.col("repeat") == r, fold_of(key, r, nfold)).otherwise(folds)
    return with_rep.withColumn("fold", folds).withColumn("repeat", F.col("repeat").cast("int"))


def fold_roles(assigned: DataFrame, nfold: int = 5) -> DataFrame:
    """Expand fold assignments to one row per fold number with role 'check' or 'fit'."""
    k = F.explode(F.sequence(F.lit(0), F.lit(nfold - 1))).alias("_k")
    return (
        assigned.select("*", k)
        .withColumn("role", F.when(F.col("fold") == F.col("_k"), "check").otherwise("fit"))
        .drop("fold")
        .withColumnRenamed("_k", "fold")
        .withColumn("fold", F.col("fold").cast("int"))
    )
