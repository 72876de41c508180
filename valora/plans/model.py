"""The price model job: labelled rows, features, search, folds, holdout metrics and the saved bundle.

Flow (all fitted state comes from training rows only):

1. prepared labelled rows; rows without a positive price are quarantined;
   label ``ln(price)``; ``split`` test/train and ``part`` test/valid/fit by
   key hash, so every joined row of a drug shares its drug's part;
2. the labelled rows are written under the shared folder, which cuts the lineage
   and survives lost executors; the featurizer is fitted on their train part, and
   the design table (key, parts, label, feature vector) applies it as it is read;
3. the search fits on 'fit' rows and scores on 'valid' rows;
4. one model per repeat and fold of the train part, with early stopping on
   the fold's check rows; the fold model with the lowest MAPE is kept;
5. that model is scored on the test part and saved with the featurizer.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.parsing import log_price
from valora.operators import boosting, tuning
from valora.operators.featurize import FeatureSpec, featurizer_parts, fit_featurizer, text_vector_column
from valora.operators.metrics import mape, regression_metrics
from valora.operators.prepare import DEFAULT_AS_OF
from valora.operators.splits import DEFAULT_SEED, fold_of, is_test, is_valid
from valora.operators.text_models import fit_text_model
from valora.sources import models as store_io

KEY = "drug_id"


@dataclass(frozen=True)
class TrainConfig:
    version: str = "latest"
    seed: int = DEFAULT_SEED
    test_share: float = 0.2
    valid_share: float = 0.2
    as_of: dt.datetime = DEFAULT_AS_OF
    budget: tuning.Budget = field(default_factory=tuning.Budget)
    tuning_objective: str = boosting.SQUARED_LOG
    final_objective: str = boosting.SQUARED
    row_fraction: float = 1.0
    spec: FeatureSpec = field(default_factory=FeatureSpec)


def labelled(prepared: DataFrame, seed: int = DEFAULT_SEED, test_share: float = 0.2,
             valid_share: float = 0.2) -> DataFrame:
    """Rows with a positive price, with ``label``, ``split`` and ``part``."""
    rows = prepared.where(F.col("price") > 0).withColumn("label", log_price("price"))
    test = is_test(KEY, seed, test_share)
    return rows.withColumns({
        "split": F.when(test, "test").otherwise("train"),
        "part": F.when(test, "test").when(is_valid(KEY, seed, valid_share), "valid").otherwise("fit"),
    })


def rejected(prepared: DataFrame) -> DataFrame:
    """Rows that cannot be labelled: price NULL or not positive."""
    return prepared.where(F.col("price").isNull() | (F.col("price") <= 0))


@dataclass
class Design:
    featurizer: PipelineModel
    info: dict
    rows: DataFrame
    table: DataFrame

    def part(self, *names: str) -> DataFrame:
        return self.table.where(F.col("part").isin(*names))

    def split(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name)

    def by_text(self) -> tuple[DataFrame, list[str], dict[str, DataFrame]]:
        """The design with the features of each text once: the rows, the names of their own features, and a table for each text column.

        A row's own features and those of its texts, in this order, are its vector in ``table``.
        """
        fill, dictionary, texts = featurizer_parts(self.featurizer)
        own = self.featurizer.stages[-1].get_state()
        own = own["numeric"] + own["categorical"]
        rows = dictionary.transform(fill.transform(self.rows)).select(
            KEY, "split", "part", "label", *(F.col(c).cast("double").alias(c) for c in own), *texts)
        tables = {c: model.transform(self.rows.select(c).distinct()).select(c, F.col(text_vector_column(c)).alias("features"))
                  for c, model in texts.items()}
        return rows, own, tables


def build_design(spark: SparkSession, prepared: DataFrame, work: str, cfg: TrainConfig,
                 reuse: bool = False, text_models=None) -> Design:
    """Write the labelled rows under ``work``, fit the featurizer on their train part and apply it to them.

    The design table derives the feature vectors as it is read: written out, they would take a hundred times
    the room of the rows. With ``reuse``, a design already written under ``work`` is read instead; the folder's
    name must then tell inputs and settings apart (see ``design_key``). ``text_models``, if given, returns the
    text models of these rows, as `build_text_models` does.
    """
    feat_path, rows_path = f"{work}/featurizer", f"{work}/rows"
    info_path = f"{work}/design_info"
    if not (reuse and _read_info(spark, info_path) is not None):
        labelled(prepared, cfg.seed, cfg.test_share, cfg.valid_share).write.mode("overwrite").parquet(rows_path)
        featurizer, info = fit_featurizer(spark.read.parquet(rows_path).where(F.col("split") == "train"), cfg.spec,
                                          text_models() if text_models else None)
        featurizer.write().overwrite().save(feat_path)
        _write_info(spark, info, info_path)
    info = _read_info(spark, info_path)
    featurizer = PipelineModel.load(feat_path)
    rows = spark.read.parquet(rows_path)
    table = featurizer.transform(rows).select(KEY, "active_ingredient", "split", "part", "label", cfg.spec.output)
    return Design(featurizer, info, rows, table)


def build_text_models(rows: DataFrame, work: str, spec: FeatureSpec) -> dict[str, tuple[PipelineModel, dict]]:
    """The text models and their summaries by column, fitted on train rows that stand for ``n`` rows each.

    They are kept under ``work`` and read from there if they exist, so that all jobs give a text the same features;
    the folder's name must tell inputs and settings apart.
    """
    spark = rows.sparkSession
    info = _read_info(spark, f"{work}/info")
    if info is None:
        texts = rows.groupBy(*spec.text).agg(F.sum("n").alias("n")).checkpoint()
        info = {}
        for c in spec.text:
            model, info[c] = fit_text_model(texts, c, text_vector_column(c), spec.threshold, spec.max_terms, "n")
            model.write().overwrite().save(f"{work}/{c}")
        _write_info(spark, info, f"{work}/info")
    return {c: (PipelineModel.load(f"{work}/{c}"), info[c]) for c in spec.text}


def design_key(fingerprint: str, cfg: TrainConfig) -> str:
    """A name for the design of the input files with this fingerprint under the settings that shape it."""
    shape = (fingerprint, cfg.seed, cfg.test_share, cfg.valid_share, cfg.as_of, cfg.spec)
    return hashlib.sha1(repr(shape).encode()).hexdigest()[:12]


def _write_info(spark: SparkSession, info: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode("overwrite").parquet(path)


def _read_info(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.parquet(path).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0]["info"]) if rows else None


def final_params(best: dict, cfg: TrainConfig) -> boosting.TreeParams:
    p = tuning.tree_params(best, cfg.seed)
    return p.with_(row_fraction=cfg.row_fraction)


def train_folds(design: Design, params: boosting.TreeParams, budget: tuning.Budget):
    """Fit one early-stopped model per (repeat, fold) of the train part; returns rows and boosters."""
    train = design.split("train")
    jobs = [(r, k) for r in range(budget.repeats) for k in range(budget.nfold)]

    def one(job):
        r, k = job
        folded = train.withColumn("_fold", fold_of(KEY, r, budget.nfold))
        fit_rows = folded.where(F.col("_fold") != k)
        check_rows = folded.where(F.col("_fold") == k)
        booster, curve, best = boosting.fit_early_stopped(fit_rows, check_rows, params, budget.patience)
        m = mape(booster.predict(check_rows.select("label", "features")))
        return {"repeat": r, "fold": k, "n_fit": fit_rows.count(), "n_check": check_rows.count(),
                "best_round": best, "mape": m}, booster

    with ThreadPoolExecutor(max(1, budget.parallelism)) as pool:
        results = list(pool.map(one, jobs))
    rows = [r for r, _ in results]
    chosen = sorted(range(len(rows)), key=lambda i: (rows[i]["mape"], rows[i]["repeat"], rows[i]["fold"]))[0]
    for i, r in enumerate(rows):
        r["chosen"] = i == chosen
    return rows, results[chosen][1]


def folds_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [(r["repeat"], r["fold"], r["n_fit"], r["n_check"], r["best_round"], float(r["mape"]), r["chosen"])
            for r in rows]
    return spark.createDataFrame(data, "repeat int, fold int, n_fit bigint, n_check bigint, best_round int, "
                                       "mape double, chosen boolean")


def scoring_pipeline(featurizer: PipelineModel, booster: boosting.Booster) -> PipelineModel:
    return PipelineModel(stages=[featurizer, booster.model])


def predict(pipeline: PipelineModel, meta: dict, rows: DataFrame, output: str = "prediction") -> DataFrame:
    """Log-price predictions of prepared rows with a saved pipeline."""
    raw = pipeline.transform(rows)
    q = F.col("_raw_prediction")
    pred = F.exp(q) - 1.0 if meta["objective"] == boosting.SQUARED_LOG else q
    return raw.withColumn(output, pred).drop("_raw_prediction", "features")


def train_model(spark: SparkSession, prepared: DataFrame, store: str, work: str,
                cfg: TrainConfig = TrainConfig()) -> DataFrame:
    """Train, evaluate and save version ``cfg.version``; returns the one-row metrics table."""
    return metrics_frame(spark, fit_and_save(spark, prepared, store, work, cfg)[1])


def fit_and_save(spark: SparkSession, prepared: DataFrame, store: str, work: str,
                 cfg: TrainConfig) -> tuple[PipelineModel, dict]:
    """As `train_model`; returns the fitted pipeline itself, not a reloaded one, and its metadata."""
    rejected(prepared).write.mode("overwrite").parquet(f"{work}/quarantine_price")
    design = build_design(spark, prepared, work, cfg)
    design.table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows = design.part("fit").select("label", "features")
        valid_rows = design.part("valid").select("label", "features")
        trials = tuning.search(fit_rows, valid_rows, cfg.budget, cfg.seed, cfg.tuning_objective)
        best = tuning.best_trial(trials)
        params = final_params(best, cfg)
        fold_rows, booster = train_folds(design, params, cfg.budget)
        test = booster.predict(design.split("test").select("label", "features"))
        n_train = design.split("train").count()
        metrics = regression_metrics(test).collect()[0]
        meta = {
            "version": cfg.version, "objective": booster.objective, "seed": cfg.seed,
            "as_of": cfg.as_of.isoformat(), "feature_names": design.info["feature_names"],
            "numeric": list(cfg.spec.numeric), "categorical": list(cfg.spec.categorical),
            "text": list(cfg.spec.text), "params": params.as_dict(), "best_trial": best,
            "budget": {k: v for k, v in asdict(cfg.budget).items()},
            "metrics": {"n_train": n_train, "n_test": int(metrics["n"]), "mape": metrics["mape"],
                        "mse": metrics["mse"], "r2": metrics["r2"]},
        }
        pipeline = scoring_pipeline(design.featurizer, booster)
        store_io.save_bundle(spark, store, cfg.version, pipeline, meta)
        tuning.trials_frame(spark, trials).write.mode("overwrite").parquet(
            store_io.table_path(store, cfg.version, "trials"))
        folds_frame(spark, fold_rows).write.mode("overwrite").parquet(
            store_io.table_path(store, cfg.version, "folds"))
    finally:
        design.table.unpersist()
    return pipeline, meta


def metrics_frame(spark: SparkSession, meta: dict) -> DataFrame:
    m = meta["metrics"]
    return spark.createDataFrame(
        [(meta["version"], int(m["n_train"]), int(m["n_test"]), m["mape"], m["mse"], m["r2"])],
        "version string, n_train bigint, n_test bigint, mape double, mse double, r2 double")


def load(spark: SparkSession, store: str, version: str):
    return store_io.load_bundle(spark, store, version)


def score(spark: SparkSession, scoring_rows: DataFrame, store: str, version: str) -> DataFrame:
    """(drug_id, price) for every prepared scoring row: price = exp(log-price prediction)."""
    pipeline, meta = load(spark, store, version)
    scored = predict(pipeline, meta, scoring_rows)
    return scored.select(KEY, F.exp(F.col("prediction")).alias("price"))
