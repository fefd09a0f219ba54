"""Feature, training, freezing and scoring jobs over the analytic and staging layers."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.operators import evaluate as E
from aidlens.operators import features as FT
from aidlens.operators import models as MD
from aidlens.operators.quality import dataset_fingerprint
from aidlens.plans.cohort_jobs import analytic, staging
from aidlens.plans.layers import input_signature
from aidlens.session import cut_lineage, work_dir
from aidlens.sources import tables as T
from aidlens.sources.storage import child_names, signature

TRAIN_YEAR = 2024
SCORE_YEAR = 2025
SPLIT_COLUMNS = ["nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad", "etnia", "obtuvo_beneficio",
                 "anio_proceso"]
FROZEN_TREES, GRID_TREES = 160, 50
FITS_AT_ONCE = 4
MODEL_FEATURES = ["nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad"]
_SPLITS: dict = {}
_FROZEN: dict = {}


def _key(spark, data_dir, *extra):
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_signature(spark, data_dir), *extra)


def side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` on each item, several at once, since the many small steps of one fit leave a cluster half idle."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(work), items))


def development_year(year: int) -> int:
    """``year``, unless it is held out for the final test: nothing may be learned from it."""
    if year >= SCORE_YEAR:
        raise ValueError(f"{year} is held out for the final test")
    return year


def year_rows(spark: SparkSession, data_dir: str, year: int = TRAIN_YEAR) -> DataFrame:
    return analytic(spark, data_dir).where(F.col("anio_proceso") == year).select(*SPLIT_COLUMNS)


def split(spark: SparkSession, data_dir: str, year: int = TRAIN_YEAR) -> DataFrame:
    """The stratified split of a year, written once so that every variant reads the same rows."""
    k = _key(spark, data_dir, development_year(year))
    if k not in _SPLITS:
        path = work_dir(spark, f"split-{uuid.uuid4().hex}")
        FT.stratified_split(year_rows(spark, data_dir, year)).write.mode("overwrite").parquet(path)
        _SPLITS[k] = path
    return spark.read.parquet(_SPLITS[k])


def _train_valid(spark, data_dir, year=TRAIN_YEAR):
    s = split(spark, data_dir, year)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "valid").drop("split")


def trainable(train: DataFrame) -> bool:
    """A model needs both label values among training rows with complete features."""
    rows = FT.complete_rows(train, FT.NUMERIC + FT.ORDINAL)
    return rows.select(FT.LABEL).distinct().limit(2).count() == 2


SCORES_SCHEMA = "obtuvo_beneficio int, probability double"


def rare_category_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.rare_category_fit(year_rows(spark, data_dir))


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.scaling_fit(year_rows(spark, data_dir))


def missing_features(columns: list[str]) -> F.Column:
    """Names of the NULL ones among ``columns``; empty if there are none."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), c) for c in columns])


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of the development year.  Rows with a NULL number are written apart with its name."""
    rows = analytic(spark, data_dir)
    apart = year_rows(spark, data_dir).withColumn("reason", missing_features(FT.NUMERIC + FT.ORDINAL)).where("reason <> ''")
    apart.write.parquet(work_dir(spark, f"incomplete-{uuid.uuid4().hex}"))
    return FT.build_feature_matrix(rows, TRAIN_YEAR, TRAIN_YEAR)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(spark, data_dir)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_valid(spark, data_dir)
    return FT.class_weights(train)


def _model_query(spark, data_dir, kind, n_trees=FROZEN_TREES):
    train, valid = _train_valid(spark, data_dir)
    if not trainable(train):
        return spark.createDataFrame([], SCORES_SCHEMA)
    model, design, scored, _ = MD.fit_and_score(kind, train, valid, n_trees=n_trees)
    path = work_dir(spark, f"models-{uuid.uuid4().hex}/{kind}")
    model.write().overwrite().save(path)
    spark.createDataFrame([(design.to_json(),)], "design string").coalesce(1).write.mode("overwrite").json(path + "_design")
    return scored.select(F.col("label").alias("obtuvo_beneficio"), "probability")


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "logistic_regression")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "random_forest")


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_query(spark, data_dir, "naive_bayes")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    train, valid = _train_valid(spark, data_dir)
    if train.limit(1).count() == 0:
        return spark.createDataFrame([], "majority int, tp long, fp long, tn long, fn long, recall double, "
                                         "precision double, f1 double, roc_auc double")
    m, scored = MD.majority_scores(train, valid)
    met = E.threshold_metrics(scored.withColumn("_g", F.lit(1)), ["_g"], 0.5)
    return met.select(F.lit(m).alias("majority"), "tp", "fp", "tn", "fn", "recall", "precision", "f1",
                      F.lit(0.5).alias("roc_auc"))


GRID_COLUMNS = ["model", "group_cod_depe", "include_etnia", "roc_auc", "average_precision", "balanced_accuracy",
                "recall", "precision", "f1", "fnr", "accuracy", "fit_seconds"]
GRID_MODELS = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes"]


_GRIDS: dict = {}


def train_baseline_grid(spark: SparkSession, data_dir: str, save: bool = True) -> DataFrame:
    """Four classifiers × school-type recode × ethnicity, plus two trivial baselines, all on
    the same split at threshold 0.5.  Only the 18 metric rows reach the driver; the written
    leaderboard is reused by later jobs on the same folder."""
    k = _key(spark, data_dir)
    if k in _GRIDS:
        return spark.read.parquet(_GRIDS[k])
    # All variants, trivial ones too, are measured on the rows that every model can score.
    train, valid = (FT.complete_rows(rows, FT.NUMERIC + FT.ORDINAL) for rows in _train_valid(spark, data_dir))
    out_dir = work_dir(spark, f"grid-{uuid.uuid4().hex}")
    schema = ("model string, group_cod_depe boolean, include_etnia boolean, roc_auc double, average_precision double, "
              "balanced_accuracy double, recall double, precision double, f1 double, fnr double, accuracy double, "
              "fit_seconds double")
    if not trainable(train):
        return spark.createDataFrame([], schema)

    def variant(options: tuple[str, bool, bool]) -> tuple:
        kind, grp, eth = options
        model, _, scored, secs = MD.fit_and_score(kind, train, valid, eth, grp, n_trees=GRID_TREES)
        if save:
            model.write().overwrite().save(f"{out_dir}/{kind}-{int(grp)}{int(eth)}")
        m = MD.metrics_row(scored)
        return (*options, *[m[c] for c in GRID_COLUMNS[3:-1]], float(secs))

    rows = side_by_side(variant, product(GRID_MODELS, (False, True), (False, True)))
    _, maj = MD.majority_scores(train, valid)
    for name, scored in (("most_frequent", maj), ("stratified", MD.stratified_scores(train, valid))):
        m = MD.metrics_row(scored)
        rows.append((name, False, False, m["roc_auc"] if name == "stratified" else 0.5, m["average_precision"],
                     m["balanced_accuracy"], m["recall"], m["precision"], m["f1"], m["fnr"], m["accuracy"], 0.0))
    grid = spark.createDataFrame(rows, schema)
    grid.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    _GRIDS[k] = f"{out_dir}/leaderboard"
    winners = variant_winners_of_grid(spark.read.parquet(_GRIDS[k]))
    winners.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/winners")
    return spark.read.parquet(_GRIDS[k])


def variant_winners_of_grid(grid: DataFrame) -> DataFrame:
    """Winners of the variant grid by the three criteria (trivial baselines excluded)."""
    board = grid.where(F.col("model").isin(*GRID_MODELS)).withColumn("variant", F.concat_ws("/", "model", F.col("group_cod_depe").cast("string"),
                                                   F.col("include_etnia").cast("string")))
    board = board.withColumn("goals_met", E.goals_met()).withColumn("anio", F.lit(TRAIN_YEAR))
    return E.variant_winners(board.withColumnRenamed("variant", "model_version"))


def ablation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return option_effects(train_baseline_grid(spark, data_dir).where(F.col("model").isin(*GRID_MODELS)))


def option_effects(grid: DataFrame) -> DataFrame:
    """Per model, option and metric: the mean with the option minus the mean without it."""
    out = None
    for opt in ("group_cod_depe", "include_etnia"):
        for met in ("roc_auc", "balanced_accuracy", "f1", "recall"):
            g = grid.groupBy("model").agg(
                (F.avg(F.when(F.col(opt), F.col(met))) - F.avg(F.when(~F.col(opt), F.col(met)))).alias("effect"))
            g = g.select("model", F.lit(opt).alias("option"), F.lit(met).alias("metric"), "effect")
            out = g if out is None else out.unionByName(g)
    return out


def tune_forest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    train, valid = _train_valid(spark, data_dir)
    tune_schema = ("group_cod_depe boolean, class_weight string, roc_auc double, threshold double, f1 double, "
                   "recall double, precision double, balanced_accuracy double, winner boolean")
    if not trainable(train):
        return spark.createDataFrame([], tune_schema)

    def variant(options: tuple[bool, str]) -> tuple:
        _, _, scored, _ = MD.fit_and_score("random_forest", train, valid, False, options[0], FROZEN_TREES,
                                           weighted=options[1] == "balanced")
        s = scored.withColumn("_g", F.lit(1))
        auc = E.roc_auc(s, ["_g"]).collect()[0]["roc_auc"]
        best = E.select_threshold(E.threshold_sweep(s, ["_g"]), ["_g"]).collect()[0]
        return (*options, auc, *[best[c] for c in ("threshold", "f1", "recall", "precision", "balanced_accuracy")])

    rows = side_by_side(variant, product((False, True), ("none", "balanced")))
    order = sorted(range(len(rows)), key=lambda i: (-(rows[i][2] or 0), -rows[i][7], -rows[i][4]))
    win = order[0]
    data = [(*r, i == win) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, tune_schema)


def load_frozen_model(spark: SparkSession, path: str) -> dict | None:
    """The forest, its design and manifest as saved in ``path``; None if no complete model is there."""
    if "_SUCCESS" not in child_names(spark, f"{path}/manifest"):  # written last
        return None
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest").first().asDict()
    design = spark.read.json(f"{path}/design").first()["design"]
    return {"path": path, "model": PipelineModel.load(f"{path}/model"),
            "design": MD.Design.from_json(design), "manifest": manifest}


def frozen_model(spark: SparkSession, data_dir: str, year: int = TRAIN_YEAR) -> dict | None:
    """The frozen forest of a year: loaded if one was saved for the same input files, else fitted and saved.

    None when the year has no trainable rows (for example when its build was stopped)."""
    k = _key(spark, data_dir, year)
    if k not in _FROZEN:
        name = hashlib.sha256(repr((k[1:], FROZEN_TREES, MD.FROZEN_THRESHOLD, MD.SEED)).encode()).hexdigest()[:32]
        path = work_dir(spark, f"frozen-pipeline-{name}")
        _FROZEN[k] = load_frozen_model(spark, path) or fit_frozen_model(spark, data_dir, path, year)
    return _FROZEN[k]


def fit_frozen_model(spark: SparkSession, data_dir: str, path: str, year: int = TRAIN_YEAR) -> dict | None:
    """Validate, refit on the whole year and save the forest with its preprocessing and manifest in ``path``."""
    train, valid = _train_valid(spark, data_dir, year)
    if not trainable(train):
        return None
    rows = year_rows(spark, data_dir, year)
    rows = rows.select(*[c for c in rows.columns if c != "etnia"])
    fp = dataset_fingerprint({"applications": T.applications(spark, data_dir).where(F.col("anio") == year),
                              "awards": T.awards(spark, data_dir).where(F.col("anio") == year)})
    (_, _, scored, _), (design, model), prints = side_by_side(lambda step: step(), [
        lambda: MD.fit_and_score("random_forest", train, valid, n_trees=FROZEN_TREES),
        lambda: MD.forest_pipeline(rows, FROZEN_TREES), fp.collect])
    s = scored.withColumn("_g", F.lit(1))
    val = E.threshold_metrics(s, ["_g"], MD.FROZEN_THRESHOLD).join(E.roc_auc(s, ["_g"]), "_g").collect()[0]
    fps = {r["table_name"]: r["fingerprint"] for r in prints}
    data_fp = ",".join([fps.get("applications", ""), fps.get("awards", "")])
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(FT.LABEL)).alias("p")).collect()[0]
    version = f"forest-{year}-{data_fp[:8]}"
    model.write().overwrite().save(f"{path}/model")
    manifest = {"model_version": version, "training_year": year, "rows": int(counts["n"]),
                "positives": int(counts["p"] or 0), "threshold": MD.FROZEN_THRESHOLD, "n_trees": FROZEN_TREES,
                "max_depth": 12, "min_leaf": 10, "features": ",".join(MODEL_FEATURES), "data_fingerprint": data_fp,
                "roc_auc": val["roc_auc"], "recall": val["recall"], "f1": val["f1"]}
    # The published-figure comparison is recorded beside the model, never enforced.
    observed = E.holdout_table(s, ["_g"], MD.FROZEN_THRESHOLD)
    E.reproduction_check(observed).coalesce(1).write.mode("overwrite").json(f"{path}/reproduction_check")
    spark.createDataFrame([(design.to_json(),)], "design string").coalesce(1).write.mode("overwrite").json(f"{path}/design")
    spark.createDataFrame([manifest]).coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return {"path": path, "model": model, "design": design, "manifest": manifest}


MANIFEST_SCHEMA = ("model_version string, training_year int, rows bigint, positives bigint, threshold double, "
                   "n_trees int, max_depth int, min_leaf int, features string, data_fingerprint string, "
                   "roc_auc double, recall double, f1 double")


def freeze_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frozen_model(spark, data_dir)
    if f is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    m = f["manifest"]
    cols = [c.split()[0] for c in MANIFEST_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(m[c] for c in cols)], MANIFEST_SCHEMA)


def score_table(df: DataFrame, frozen: dict, keep: list[str]) -> DataFrame:
    """Probability, percent and class at the frozen threshold for rows with six features."""
    scored = frozen["model"].transform(df.select(*keep, *MODEL_FEATURES))
    p = scored.select(*keep, MD.probability_of_one(scored).alias("probability"))
    return p.select(*keep, F.lit(frozen["manifest"]["model_version"]).alias("model_version"), "probability",
                    F.round(100.0 * F.col("probability"), 2).alias("probability_pct"),
                    (F.col("probability") >= F.lit(MD.FROZEN_THRESHOLD)).cast("int").alias("predicted"))


BATCH_SCORES_SCHEMA = ("anio int, mrun string, model_version string, probability double, probability_pct double, "
                       "predicted int")


def score_applicants_batch(spark: SparkSession, data_dir: str, year: int = SCORE_YEAR) -> DataFrame:
    frozen = frozen_model(spark, data_dir)
    if frozen is None:
        return spark.createDataFrame([], BATCH_SCORES_SCHEMA)
    rows = FT.complete_rows(staging(spark, data_dir).where(F.col("anio") == year), MODEL_FEATURES)
    out = work_dir(spark, f"scores-{uuid.uuid4().hex}")  # a folder for each run, so earlier results stay readable
    path = f"{out}/scores"
    (score_table(rows, frozen, ["anio", "mrun"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("anio", "model_version").parquet(path))
    (unscorable_applicants(spark, data_dir, year).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("anio").parquet(f"{out}/unscorable"))
    return spark.read.parquet(path).where(F.col("anio") == year).select(*[c.split()[0] for c in BATCH_SCORES_SCHEMA.split(", ")])


def unscorable_applicants(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Staging rows set aside from scoring, with the names of their NULL features; of one year or all."""
    rows = staging(spark, data_dir)
    return (rows if year is None else rows.where(F.col("anio") == year)).select(
        "anio", "mrun", missing_features(MODEL_FEATURES).alias("reason")).where("reason <> ''")


HOLDOUT_SCHEMA = ("model_version string, anio int, threshold double, n long, excluded long, positives long, tp long, "
                  "fp long, tn long, fn long, recall double, precision double, f1 double, fnr double, accuracy double, "
                  "balanced_accuracy double, roc_auc double, average_precision double")


def frozen_model_holdout_test(spark: SparkSession, data_dir: str, year: int = SCORE_YEAR) -> DataFrame:
    """Evaluate the saved forest on a year that it was not trained on, and write the report."""
    frozen = frozen_model(spark, data_dir)
    if frozen is None:
        return spark.createDataFrame([], HOLDOUT_SCHEMA)
    if year == frozen["manifest"]["training_year"]:
        raise ValueError(f"{year} is the year that the model was trained on")
    frozen = load_frozen_model(spark, frozen["path"])
    rows = year_rows(spark, data_dir, year)
    complete = FT.complete_rows(rows, MODEL_FEATURES)
    scores = cut_lineage(score_table(complete, frozen, [FT.LABEL]).select("model_version", F.col(FT.LABEL).alias("label"), "probability"))
    g = ["model_version"]
    total = rows.count()
    report = (E.threshold_metrics(scores, g, frozen["manifest"]["threshold"])
              .join(E.roc_auc(scores, g).select(*g, "roc_auc"), g)
              .join(E.average_precision(scores, g).select(*g, "average_precision"), g)
              .withColumn("anio", F.lit(year)).withColumn("excluded", F.lit(total) - F.col("n"))
              .withColumn("positives", F.col("tp") + F.col("fn")))
    report = report.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in HOLDOUT_SCHEMA.split(", ")])
    path = work_dir(spark, f"holdout-{uuid.uuid4().hex}")
    checksum = hashlib.sha256(repr(signature(spark, f"{frozen['path']}/model")).encode()).hexdigest()
    report.withColumn("model_checksum", F.lit(checksum)).write.json(path)
    return spark.read.schema(HOLDOUT_SCHEMA).json(path)


def prepare_training_matrix(spark: SparkSession, data_dir: str, year: int = TRAIN_YEAR) -> DataFrame:
    """Split and encode a development year, and save what was learned for encoding later years alike."""
    rows, fitted = FT.training_matrix(split(spark, data_dir, year))
    spark.createDataFrame([(json.dumps(fitted),)], "preprocessing string").coalesce(1).write.json(
        work_dir(spark, f"preprocessing-{uuid.uuid4().hex}"))
    return rows.select("split", *[c for c in SPLIT_COLUMNS if c != "anio_proceso"], "features")
