"""Registered model jobs: fits, search, folds, holdout evaluation and the versioned model.

Tree ensembles on MLlib cost one Spark job per tree level, and the text
components make the feature vector about 1,200 wide: the full search (30 trials
of 100 to 500 trees, then 5 folds of up to 500 rounds) is meant for a cluster.

Single fits share the design table of their input files, which is built anew
when a file changes. Scoring, holdout and fold reports load a model that
``train_price_model`` has saved, and fail where there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from valora.operators import boosting, keyed_boosting, tuning
from valora.operators.metrics import ape, regression_metrics
from valora.operators.prepare import each_row, prepare_rows
from valora.operators.registry import apply_updates
from valora.operators.splits import fold_of
from valora.plans import model as M
from valora.plans import sqlparts as _q
from valora.plans.preparation import counted_training_rows, scoring_rows, training_rows
from valora.session import ensure_checkpoint_dir, output_dir
from valora.sources import models as store_io
from valora.sources.csv import write_csv
from valora.sources.tables import read_table, table_fingerprint

QUERY_BUDGET = tuning.Budget()
# A save-and-load check needs a model, not a good one: few trials and folds, over the whole search space.
ROUNDTRIP_BUDGET = tuning.Budget(random_trials=2, guided_trials=1, nfold=2)
QUERY_CONFIG = M.TrainConfig(budget=QUERY_BUDGET)

# The fixed parameter sets of the single-fit jobs.
# 32 bins, as 256 take nearly twice as long over the 1,200 or so text components.
HOLDOUT_PARAMS = boosting.TreeParams(n_estimators=100, max_depth=6, learning_rate=0.15,
                                     col_fraction=0.85, row_fraction=0.85, seed=120, max_bins=32)
SCORED_PARAMS = boosting.TreeParams(n_estimators=400, max_depth=6, learning_rate=0.15,
                                    col_fraction=0.85, row_fraction=1.0, min_child_weight=0.6, seed=120)
CURVE_ROUNDS = 500


def _work(spark: SparkSession, folder: str, name: str = "design") -> str:
    ensure_checkpoint_dir(spark)
    return output_dir(spark, folder, name)


def model_store(spark: SparkSession, folder: str) -> str:
    return output_dir(spark, folder, "models")


def _design_key(spark: SparkSession, folder: str) -> str:
    return M.design_key(table_fingerprint(spark, folder, ["drugs_train", "packaging", "ingredients"]), QUERY_CONFIG)


def counted_train_part(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled rows of the train part without packaging's features; ``n`` is how many of them each row stands for."""
    return M.labelled(counted_training_rows(spark, folder)).where(F.col("split") == "train")


def text_models(spark: SparkSession, folder: str) -> dict:
    """The text models of the train part with their summaries, by column. They need no design; the design contains them."""
    return M.build_text_models(counted_train_part(spark, folder), _work(spark, folder, f"text-{_design_key(spark, folder)}"), QUERY_CONFIG.spec)


def design(spark: SparkSession, folder: str) -> M.Design:
    return M.build_design(spark, training_rows(spark, folder), _work(spark, folder, f"design-{_design_key(spark, folder)}"), QUERY_CONFIG,
                          reuse=True, text_models=lambda: text_models(spark, folder))


def train_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train end to end and save version 'latest'; one metrics row."""
    return M.train_model(spark, training_rows(spark, folder), model_store(spark, folder),
                         _work(spark, folder), QUERY_CONFIG)


def _holdout_fit(spark, folder, objective):
    rows, own, texts = design(spark, folder).by_text()
    train = rows.where(F.col("split") == "train")
    booster = keyed_boosting.fit(train, own, texts, HOLDOUT_PARAMS, objective)
    test = booster.predict(rows.where(F.col("split") == "test"))
    m = regression_metrics(test)
    n_train = boosting.trainable(train, objective).count()
    n_all = train.count()
    return m.select(F.lit(n_train).cast("bigint").alias("n_train"),
                    F.lit(n_all - n_train).cast("bigint").alias("n_rejected"),
                    F.col("n").alias("n_test"), "mape", "mse", "r2")


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_fit(spark, folder, boosting.SQUARED).drop("n_rejected")


def fit_boosted_trees_squared_log(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_fit(spark, folder, boosting.SQUARED_LOG)


def early_stopping_curve(spark: SparkSession, folder: str, patience: int | None = None) -> DataFrame:
    """Validation MAPE per round on fold 0 of repeat 0, with the best round flagged."""
    p = QUERY_BUDGET.patience if patience is None else patience
    d = design(spark, folder)
    folded = d.split("train").withColumn("_fold", fold_of(M.KEY, 0, QUERY_BUDGET.nfold))
    fit_rows = folded.where("_fold != 0").select("label", "features")
    check_rows = folded.where("_fold = 0").select("label", "features")
    _, curve, best = boosting.fit_early_stopped(fit_rows, check_rows, HOLDOUT_PARAMS.with_(n_estimators=CURVE_ROUNDS), p)
    rows = [(i + 1, float(curve[i]), i + 1 == best) for i in range(len(curve))]
    return spark.createDataFrame(rows, "round int, valid_mape double, is_best boolean")


def score_param_set(spark: SparkSession, folder: str) -> DataFrame:
    d = design(spark, folder)
    fit_rows = d.part("fit").select("label", "features")
    valid_rows = d.part("valid").select("label", "features")
    s = tuning.score_params(fit_rows, valid_rows, SCORED_PARAMS, boosting.SQUARED_LOG)
    n_fit = boosting.trainable(fit_rows, boosting.SQUARED_LOG).count()
    return spark.createDataFrame([(n_fit, valid_rows.count(), float(s))],
                                 "n_fit bigint, n_valid bigint, score double")


def _trials(spark, folder) -> DataFrame:
    store = model_store(spark, folder)
    return spark.read.parquet(store_io.table_path(store, "latest", "trials"))


def random_search_trials(spark: SparkSession, folder: str) -> DataFrame:
    return _trials(spark, folder).where(F.col("trial") < QUERY_BUDGET.random_trials)


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every trial of the search, with its phase ('random' or 'guided')."""
    t = _trials(spark, folder)
    phase = F.when(F.col("trial") < QUERY_BUDGET.random_trials, "random").otherwise("guided")
    return t.withColumn("phase", phase)


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    return _trials(spark, folder).orderBy(F.desc("score"), "trial").limit(1)


def kfold_train_select(spark: SparkSession, folder: str) -> DataFrame:
    store = model_store(spark, folder)
    return spark.read.parquet(store_io.table_path(store, "latest", "folds"))


def predict_holdout(spark: SparkSession, folder: str) -> DataFrame:
    store = model_store(spark, folder)
    pipeline, meta = M.load(spark, store, "latest")
    rows = M.labelled(training_rows(spark, folder)).where(F.col("split") == "test")
    return M.predict(pipeline, meta, rows).select(M.KEY, "label", "prediction")


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return regression_metrics(predict_holdout(spark, folder))


def _group_mean_predictions(fit_rows: DataFrame, check_rows: DataFrame) -> DataFrame:
    """Stand-in prediction: mean label of fit rows of the same dosage form (NULL a form of its own); ``n`` counts rows."""
    mean = F.sum(F.col("label") * F.col("n")) / F.sum("n")
    means = fit_rows.groupBy(F.col("dosage_form").alias("_form")).agg(mean.alias("_form_mean"))
    overall = fit_rows.agg(mean).collect()[0][0]
    j = check_rows.join(means, F.col("dosage_form").eqNullSafe(F.col("_form")), "left")
    return j.withColumn("prediction", F.coalesce(F.col("_form_mean"), F.lit(overall).cast("double")))


def baseline_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    path = output_dir(spark, folder, "holdout_baseline_rows")
    # The prediction and its error depend on nothing else, so equal rows are written once with their number.
    rows = M.labelled(counted_training_rows(spark, folder)).groupBy("dosage_form", "label", "split").agg(F.sum("n").alias("n"))
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    pred = _group_mean_predictions(rows.where("split = 'train'"), rows.where("split = 'test'"))
    return regression_metrics(each_row(pred), percent=True)


def fold_mape_baseline(spark: SparkSession, folder: str, nfold: int = 5) -> DataFrame:
    """MAPE of the per-dosage-form mean predictor on every fold, in one pass.

    The fit rows of fold k are the train rows of the other folds, so their
    per-form sum and count are the form's totals minus fold k's share. One
    aggregate by (form, fold) gives every fold's stand-in prediction; the
    table of that aggregate is bounded by forms x folds.
    """
    rows = M.labelled(counted_training_rows(spark, folder)).where("split = 'train'")
    rows = rows.groupBy("dosage_form", "label", fold_of(M.KEY, 0, nfold).alias("fold")).agg(F.sum("n").alias("n"))
    # Equal rows once with their number, and written once: the joins behind them then run once for the several aggregates below.
    path = output_dir(spark, folder, "fold_baseline_rows")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    cell = rows.groupBy("dosage_form", "fold").agg(F.sum(F.col("label") * F.col("n")).alias("s"), F.sum("n").alias("c"))
    per_fold = cell.groupBy("fold").agg(F.sum("s").alias("fs"), F.sum("c").alias("fc"))
    per_form = cell.groupBy("dosage_form").agg(F.sum("s").alias("ts"), F.sum("c").alias("tc"))
    all_s, all_c = cell.agg(F.sum("s"), F.sum("c")).collect()[0]
    per_form = per_form.withColumnRenamed("dosage_form", "_pf_form")
    stats = (cell.join(per_form, F.col("dosage_form").eqNullSafe(F.col("_pf_form"))).drop("_pf_form")
             .join(per_fold, "fold"))
    pred = (F.when(F.col("tc") - F.col("c") > 0, (F.col("ts") - F.col("s")) / (F.col("tc") - F.col("c")))
            .otherwise((F.lit(all_s) - F.col("fs")) / (F.lit(all_c) - F.col("fc"))))
    stats = stats.select(F.col("dosage_form").alias("_form"), F.col("fold").alias("_fold"), pred.alias("prediction"))
    j = rows.join(stats, (F.col("fold") == F.col("_fold"))
                  & F.col("dosage_form").eqNullSafe(F.col("_form")))
    error = F.sum(ape(F.col("label"), F.col("prediction")) * F.col("n")) / F.sum("n")
    out = j.groupBy("fold").agg(F.sum("n").alias("n_check"), error.alias("mape"))
    w = Window.orderBy("mape", "fold")
    return out.select(F.lit(0).alias("repeat"), F.col("fold").cast("int"), "n_check", "mape",
                      (F.row_number().over(w) == 1).alias("chosen"))


def score_drugs(spark: SparkSession, folder: str, version: str = "latest") -> DataFrame:
    """Score the facts to score with a saved model and write the CSV submission."""
    store = model_store(spark, folder)
    scored = M.score(spark, scoring_rows(spark, folder), store, version)
    path = write_csv(scored, output_dir(spark, folder, f"submission_{version}"))
    return spark.read.schema("drug_id string, price double").option("header", True).csv(path)


def registry_facts(spark: SparkSession, folder: str) -> DataFrame:
    return apply_updates(read_table(spark, folder, "drugs_train"), read_table(spark, folder, "drug_updates"))


def retrain_on_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the registry after the change feed; save as version 'registry'."""
    facts = registry_facts(spark, folder).drop("last_update_id")
    prepared = prepare_rows(facts, read_table(spark, folder, "packaging"), read_table(spark, folder, "ingredients"))
    cfg = M.TrainConfig(version="registry", budget=QUERY_BUDGET)
    return M.train_model(spark, prepared, model_store(spark, folder), _work(spark, folder, "registry_design"), cfg)


def score_registry(spark: SparkSession, folder: str, version: str = "latest") -> DataFrame:
    """Score every drug of the registry with a saved model and write the CSV."""
    store = model_store(spark, folder)
    facts = registry_facts(spark, folder).drop("last_update_id", "price")
    prepared = prepare_rows(facts, read_table(spark, folder, "packaging"), read_table(spark, folder, "ingredients"),
                            packaging_join="left", keep_price=False)
    scored = M.score(spark, prepared, store, version)
    path = write_csv(scored, output_dir(spark, folder, f"registry_submission_{version}"))
    return spark.read.schema("drug_id string, price double").option("header", True).csv(path)


def model_save_load_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a small model, save it as 'v1', reload it in a new session and score with both."""
    store = output_dir(spark, folder, "roundtrip_models")
    work = _work(spark, folder)
    cfg = M.TrainConfig(version="v1", budget=ROUNDTRIP_BUDGET)
    pipeline, meta = M.fit_and_save(spark, training_rows(spark, folder), store, work, cfg)
    rows_path = output_dir(spark, folder, "roundtrip_rows")
    scoring_rows(spark, folder).withColumn("_row", F.monotonically_increasing_id()).write.mode(
        "overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    before = M.predict(pipeline, meta, rows).select("_row", M.KEY, F.exp("prediction").alias("price_before"))
    fresh = spark.newSession()
    pipeline2, meta2 = M.load(fresh, store, "v1")
    after = M.predict(pipeline2, meta2, fresh.read.parquet(rows_path)).select(
        "_row", F.exp("prediction").alias("price_after"))
    after_path = output_dir(spark, folder, "roundtrip_after")
    after.write.mode("overwrite").parquet(after_path)
    out_path = output_dir(spark, folder, "roundtrip_scores")
    before.join(spark.read.parquet(after_path), "_row").drop("_row").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# Reference queries (DuckDB) of the stand-in predictor jobs.
_LABELLED_SQL = f"""
SELECT drug_id, dosage_form, ln(price) AS y,
       {_q.split_h('test')} / 4294967296.0 < 0.2 AS is_test,
       CAST({_q.split_h('fold', seed='42')} % 5 AS INTEGER) AS fold
FROM ({_q.training_rows_sql()}) WHERE price > 0"""
BASELINE_HOLDOUT_SQL = f"""
WITH r AS ({_LABELLED_SQL}),
m AS (SELECT dosage_form, avg(y) AS fm FROM r WHERE NOT is_test GROUP BY 1),
a AS (SELECT avg(y) AS am FROM r WHERE NOT is_test),
p AS (SELECT r.y, coalesce(m.fm, a.am) AS p FROM r LEFT JOIN m ON r.dosage_form IS NOT DISTINCT FROM m.dosage_form
      CROSS JOIN a WHERE r.is_test)
SELECT count(*) AS n, avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       CASE WHEN count(*) FILTER (WHERE y = 0) > 0 THEN NULL ELSE 100 * avg(abs((y - p) / y)) END AS mape_percent,
       avg((y - p) * (y - p)) AS mse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y)
            WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM p"""
FOLD_BASELINE_SQL = f"""
WITH r AS (SELECT * FROM ({_LABELLED_SQL}) WHERE NOT is_test),
k AS (SELECT DISTINCT fold AS k FROM r),
m AS (SELECT k.k, r.dosage_form, avg(r.y) AS fm FROM k JOIN r ON r.fold <> k.k GROUP BY 1, 2),
a AS (SELECT k.k, avg(r.y) AS am FROM k JOIN r ON r.fold <> k.k GROUP BY 1),
f AS (SELECT r.fold, count(*) AS n_check,
             avg(abs(r.y - coalesce(m.fm, a.am)) / greatest(abs(r.y), 2.220446049250313e-16)) AS mape
      FROM r LEFT JOIN m ON m.k = r.fold AND r.dosage_form IS NOT DISTINCT FROM m.dosage_form
      JOIN a ON a.k = r.fold GROUP BY 1)
SELECT 0 AS repeat, fold, n_check, mape, row_number() OVER (ORDER BY mape, fold) = 1 AS chosen FROM f"""
