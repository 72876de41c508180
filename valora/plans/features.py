"""Feature jobs: fill values, category dictionaries, text models and assembled vectors.

All state is fitted on the train part of the prepared labelled rows. Fill values
and dictionaries are fitted by themselves; jobs over text components read the text
models of ``valora.plans.training``, which are part of the design of the price model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from valora.functions.text import ascii_fold, normalize_ws, tokenize
from valora.operators import encode, impute
from valora.operators.featurize import text_vector_column
from valora.operators.numbering import with_positions
from valora.operators.prepare import counted_packaging, each_row
from valora.operators.text_models import feature_prefix
from valora.plans import model as M
from valora.plans.preparation import counted_scoring_rows, scoring_rows, training_rows
from valora.plans.training import counted_train_part, design, text_models
from valora.session import ensure_checkpoint_dir
from valora.sources.tables import read_table
from valora.spec import CATEGORY_COLUMNS, FACT_FEATURES, NUMERIC_FEATURES, PACKAGING_FEATURES, TEXT_COLUMNS


def train_part(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared labelled rows of the train part (price > 0, not held out)."""
    return M.labelled(training_rows(spark, folder)).where(F.col("split") == "train")


def _fill_and_dictionary(spark: SparkSession, folder: str):
    """The fill values of the facts' features and the category dictionaries of the train part; its joins run once for both."""
    rows = counted_train_part(spark, folder).select("n", *FACT_FEATURES, *CATEGORY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return impute.fit_fill_values(rows, FACT_FEATURES, CATEGORY_COLUMNS, "n"), encode.fit_category_dictionary(rows, CATEGORY_COLUMNS)
    finally:
        rows.unpersist()


def _fill_values(spark: SparkSession, folder: str) -> impute.FillValuesModel:
    """The fill values of every feature over the train part."""
    rows = counted_train_part(spark, folder).select("n", "lower_description", *FACT_FEATURES, *CATEGORY_COLUMNS)
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        packs = counted_packaging(rows, read_table(spark, folder, "packaging"))
        return impute.fit_fill_values(rows, FACT_FEATURES, CATEGORY_COLUMNS, "n").with_values_of(
            impute.fit_fill_values(packs, PACKAGING_FEATURES, [], "n"))
    finally:
        rows.unpersist()


def fit_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    return _fill_values(spark, folder).table(spark)


def apply_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    fill = _fill_values(spark, folder)
    cols = [M.KEY] + NUMERIC_FEATURES + CATEGORY_COLUMNS + ["active_ingredient"]
    return fill.transform(scoring_rows(spark, folder)).select(*cols)


def guard_unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    fill, dictionary = _fill_and_dictionary(spark, folder)
    guarded = dictionary.guard(fill.transform(counted_scoring_rows(spark, folder)))
    return each_row(guarded.select(M.KEY, "active_ingredient", *CATEGORY_COLUMNS, "n"))


def fit_category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return encode.fit_category_dictionary(counted_train_part(spark, folder), CATEGORY_COLUMNS).table()


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    fill, dictionary = _fill_and_dictionary(spark, folder)
    encoded = dictionary.transform(fill.transform(counted_scoring_rows(spark, folder)))
    return each_row(encoded.select(M.KEY, "active_ingredient", *CATEGORY_COLUMNS, "n"))


def ascii_fold_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "ingredients").select(F.col("active_ingredient").alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", ascii_fold(F.col("raw")).alias("folded"))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    ing = read_table(spark, folder, "ingredients").select(
        F.lit("active_ingredient").alias("column_name"), F.col("active_ingredient").alias("raw"))
    comp = read_table(spark, folder, "drugs_train").select(
        F.lit("pharmaceutical_companies").alias("column_name"),
        normalize_ws("pharmaceutical_companies").alias("raw"))
    texts = ing.unionByName(comp).where(F.col("raw").isNotNull()).distinct()
    return texts.withColumn("terms", tokenize(ascii_fold(F.col("raw"))))


def counted_texts(rows: DataFrame) -> DataFrame:
    """Each distinct text of both text columns with its terms and its number of rows: column_name, text, n, terms.

    ``n`` of the given rows tells how many rows each stands for.

    Written once, as the joins behind the rows would otherwise run again for every use.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    texts = rows.select("n", *TEXT_COLUMNS).unpivot(["n"], TEXT_COLUMNS, "column_name", "text")
    texts = texts.groupBy("column_name", "text").agg(F.sum("n").alias("n"))
    return texts.withColumn("terms", tokenize(ascii_fold("text"))).checkpoint()


def document_frequencies(texts: DataFrame) -> DataFrame:
    """(column_name, term, df) over counted texts; every row of a text counts."""
    terms = texts.select("column_name", "n", F.explode(F.array_distinct("terms")).alias("term"))
    return terms.groupBy("column_name", "term").agg(F.sum("n").alias("df"))


def term_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    counts = document_frequencies(counted_texts(counted_train_part(spark, folder)))
    return with_positions(counts, "column_name", "term", "term_index").select("column_name", "term", "term_index", "df")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    texts = counted_texts(counted_train_part(spark, folder))
    rows = texts.groupBy("column_name").agg(F.sum("n").alias("rows"))
    counts = texts.select("column_name", "text", F.explode("terms").alias("term")).groupBy("column_name", "text", "term").agg(F.count("*").alias("tf"))
    idf = F.ln((F.lit(1.0) + F.col("rows")) / (F.lit(1.0) + F.col("df"))) + 1.0
    raw = (counts.join(document_frequencies(texts), ["column_name", "term"]).join(F.broadcast(rows), "column_name")  # a row for each column
           .select("column_name", "text", "term", (F.col("tf") * idf).alias("raw")))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("column_name", "text")))
    return raw.select("column_name", "text", "term", (F.col("raw") / length).alias("weight"))


def top_terms_by_frequency(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    counts = document_frequencies(counted_texts(counted_train_part(spark, folder)))
    w = Window.partitionBy("column_name").orderBy(F.desc("df"), "term")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("column_name", "rank", "term", "df"))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    terms = counted_texts(counted_train_part(spark, folder)).select("column_name", F.explode("terms").alias("term"))
    return terms.groupBy("column_name").agg(F.approx_count_distinct("term", 0.01).cast("double").alias("approx_terms"))


def pca_retained_variance(spark: SparkSession, folder: str) -> DataFrame:
    rows = []
    for c, (_, s) in text_models(spark, folder).items():
        total = 0.0
        for j in range(s["k"]):
            total += s["ratios"][j]
            rows.append((c, j, float(s["ratios"][j]), float(total)))
    return spark.createDataFrame(rows, "column_name string, component int, ratio double, cumulative double")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    texts = counted_texts(counted_train_part(spark, folder))
    parts = []
    for c, (model, _) in text_models(spark, folder).items():
        out = model.transform(texts.where(F.col("column_name") == c).select(F.col("text").alias(c)))
        parts.append(out.select(F.lit(c).alias("column_name"), F.col(c).alias("text"),
                                F.posexplode(vector_to_array(F.col(text_vector_column(c)))).alias("component", "value")))
    return parts[0].unionByName(parts[1]).select(
        "column_name", "text", F.col("component").cast("int"), "value")


def _named_text_features(rows: DataFrame, models: dict) -> DataFrame:
    """The components of both texts of each drug and ingredient, a row for each."""
    # A short row becomes a thousand and more, so rows are spread over all tasks, however few bytes they are.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(M.KEY, *TEXT_COLUMNS).repartition(tasks, M.KEY, "active_ingredient").distinct()
    for model, _ in models.values():
        found = model.transform(found)
    names = F.array(*(F.lit(f"{feature_prefix(c)}_{j}") for c in TEXT_COLUMNS for j in range(models[c][1]["k"])))
    values = F.concat(*(vector_to_array(text_vector_column(c)) for c in TEXT_COLUMNS))
    found = found.select(M.KEY, "active_ingredient", F.posexplode(values).alias("at", "value"))
    return found.select(M.KEY, "active_ingredient", F.get(names, F.col("at")).alias("feature"), "value")


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    return _named_text_features(counted_train_part(spark, folder), text_models(spark, folder))


def apply_text_models(spark: SparkSession, folder: str) -> DataFrame:
    return _named_text_features(counted_scoring_rows(spark, folder), text_models(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    d = design(spark, folder)
    return d.table.select(M.KEY, "split", "label", vector_to_array("features").alias("features"))


