"""Model fitting and scoring with Spark MLlib: logistic regression, decision tree,
random forest, Gaussian naive Bayes, trivial baselines, the variant grid, forest tuning,
freezing with a manifest, and batch scoring at a fixed threshold."""

from __future__ import annotations

import json
import math
import time
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.operators import evaluate as E
from aidlens.operators import features as FT
from aidlens.session import cut_lineage

LABEL = FT.LABEL
SEED = 42
FROZEN_THRESHOLD = 0.42
FIT_PARTITION_ROWS = 50_000


@dataclass
class Design:
    """How rows become feature vectors: columns, learned categories and scaling."""
    numeric: list = field(default_factory=lambda: FT.NUMERIC + FT.ORDINAL)
    nominal: list = field(default_factory=lambda: list(FT.NOMINAL))
    group_cod_depe: bool = False
    cats: dict = field(default_factory=dict)
    scaling: list = field(default_factory=list)

    def names(self) -> list[str]:
        return FT.feature_names(self.numeric, self.nominal, self.cats)

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "nominal": self.nominal, "group_cod_depe": self.group_cod_depe,
                           "cats": self.cats, "scaling": self.scaling, "features": self.names()})

    @staticmethod
    def from_json(text: str) -> "Design":
        d = json.loads(text)
        return Design(d["numeric"], d["nominal"], d["group_cod_depe"], d["cats"], d["scaling"])


def fit_design(train: DataFrame, include_etnia: bool = False, group_cod_depe: bool = False,
               scale: bool = False) -> Design:
    nominal = list(FT.NOMINAL) + (["etnia"] if include_etnia else [])
    d = Design(nominal=nominal, group_cod_depe=group_cod_depe)
    FT.assert_no_forbidden(d.numeric + d.nominal)
    prepared = FT.complete_rows(FT.prepare_nominal(train, group_cod_depe), d.numeric)
    d.cats = FT.nominal_categories(prepared, nominal)
    if scale:
        d.scaling = [r.asDict() for r in FT.scaling_fit(prepared, FT.NUMERIC).collect()]
    return d


def featurize(df: DataFrame, d: Design, keep=()) -> DataFrame:
    """Rows with complete numeric features, with a ``features`` vector column."""
    x = FT.complete_rows(FT.prepare_nominal(df, d.group_cod_depe), d.numeric)
    if d.scaling:
        x = FT.scale_columns(x, d.scaling)
    return x.select(*keep, array_to_vector(FT.feature_array(d.numeric, d.nominal, d.cats)).alias("features"))


def max_bins(train: DataFrame, columns=("nem", "edad")) -> int:
    """Enough bins for every distinct value of the continuous columns to be a split.

    Tables with more rows than the square of the bins would have their splits found from a sample."""
    row = train.agg(F.count(F.lit(1)).alias("_n"), *[F.count_distinct(c).alias(c) for c in columns]).collect()[0]
    return max(32, math.isqrt(row["_n"]) + 1, *[(row[c] or 0) + 1 for c in columns])


def fixed_layout(rows: DataFrame, n_rows: int) -> DataFrame:
    """Rows dealt out and ordered by their values alone.

    Trees draw their samples by partition and position, so this makes a fit with the same rows and seed
    repeatable on any cluster and for any layout of the input."""
    keys = ["_values", *[c for c in rows.columns if c != "features"]]
    return (rows.withColumn("_values", vector_to_array("features"))
            .repartition(max(1, -(-n_rows // FIT_PARTITION_ROWS)), *keys).sortWithinPartitions(*keys).drop("_values"))


def estimator(kind: str, n_rows: int, bins: int = 32, n_trees: int = 50, weight_col: str | None = None,
              seed: int = SEED):
    """The untrained model.  Trees remember each row's node, else every level would walk all rows down from the root again."""
    if kind == "logistic_regression":
        return LogisticRegression(labelCol=LABEL, maxIter=500, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
                                  standardization=False, **({"weightCol": weight_col} if weight_col else {}))
    if kind == "decision_tree":
        return DecisionTreeClassifier(labelCol=LABEL, maxDepth=10, minInstancesPerNode=20, maxBins=bins, seed=seed,
                                      cacheNodeIds=True, **({"weightCol": weight_col} if weight_col else {}))
    if kind == "random_forest":
        return RandomForestClassifier(labelCol=LABEL, numTrees=n_trees, maxDepth=12, minInstancesPerNode=10,
                                      featureSubsetStrategy="sqrt", maxBins=bins, seed=seed, bootstrap=True,
                                      cacheNodeIds=True, **({"weightCol": weight_col} if weight_col else {}))
    if kind == "naive_bayes":
        return NaiveBayes(labelCol=LABEL, modelType="gaussian", **({"weightCol": weight_col} if weight_col else {}))
    raise ValueError(f"unknown model {kind!r}")


def forest_pipeline(rows: DataFrame, n_trees: int, seed: int = SEED) -> tuple[Design, PipelineModel]:
    """The project's forest, fitted on ``rows``, in one model with its preprocessing, so that it scores raw profiles.

    Class weights are those of all rows; rows with a NULL number are neither learned from nor scored."""
    design = fit_design(rows)
    weighted = FT.with_weights(featurize(rows, design, keep=(LABEL,)), FT.class_weights(rows), col="_w")
    n = weighted.count()
    forest = estimator("random_forest", n, max_bins(rows), n_trees, "_w", seed).fit(fixed_layout(weighted, n))
    slots = [f"CAST({c} AS DOUBLE)" for c in design.numeric]
    slots += [f"IF(CAST({c} AS STRING) <=> '{v}', 1D, 0D)" for c in design.nominal for v in design.cats[c]]
    names = [f"slot_{i}" for i in range(len(slots))]
    values = SQLTransformer(statement=f"SELECT *, {', '.join(f'{s} AS {n}' for s, n in zip(slots, names))} FROM __THIS__ "
                                      f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in design.numeric)}")
    return design, PipelineModel([values, VectorAssembler(inputCols=names, outputCol="features"), forest])


SCALED = {"logistic_regression", "naive_bayes"}


def probability_of_one(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def fit_and_score(kind: str, train: DataFrame, valid: DataFrame, include_etnia=False, group_cod_depe=False,
                  n_trees: int = 50, weighted: bool = True, seed: int = SEED):
    """Fit one variant on ``train`` and score ``valid``; returns (model, design, scored, seconds)."""
    d = fit_design(train, include_etnia, group_cod_depe, scale=kind in SCALED)
    xt = featurize(train, d, keep=(LABEL,))
    wcol = None
    if kind in ("random_forest",) and weighted:
        xt = FT.with_weights(xt, FT.class_weights(train), col="_w")
        wcol = "_w"
    bins = max_bins(train) if kind in ("decision_tree", "random_forest") else 32
    n = xt.count()
    t0 = time.perf_counter()
    model = estimator(kind, n, bins, n_trees, wcol, seed).fit(fixed_layout(xt, n))
    secs = time.perf_counter() - t0
    xv = featurize(valid, d, keep=(LABEL,))
    scored = model.transform(xv).select(F.col(LABEL).alias("label"), vector_to_array(F.col("probability"))[1].alias("probability"))
    # Validation scores are small; checkpointing them keeps the model's predict expression
    # from being inlined into every downstream metric expression.
    return model, d, cut_lineage(scored), secs


def majority_label(train: DataFrame) -> int:
    r = train.agg(F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("p"), F.count(F.lit(1)).alias("n")).collect()[0]
    return 1 if r["p"] * 2 >= r["n"] else 0


def majority_scores(train: DataFrame, valid: DataFrame) -> tuple[int, DataFrame]:
    m = majority_label(train)
    return m, valid.select(F.col(LABEL).alias("label"), F.lit(float(m)).alias("probability"))


def stratified_scores(train: DataFrame, valid: DataFrame, seed: int = SEED) -> DataFrame:
    """Random 0/1 at the training prior, drawn from a seeded hash of each row."""
    prior = train.agg(F.avg(F.col(LABEL).cast("double"))).collect()[0][0] or 0.0
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in valid.columns]), F.lit(1_000_000)) / 1_000_000.0
    return valid.select(F.col(LABEL).alias("label"), F.when(u < prior, 1.0).otherwise(0.0).alias("probability"))


def metrics_row(scored: DataFrame, threshold: float = 0.5) -> dict:
    """Metrics of one scored table; a handful of numbers reach the driver."""
    s = scored.withColumn("_g", F.lit(1))
    m = E.threshold_metrics(s, ["_g"], threshold)
    auc = E.roc_auc(s, ["_g"])
    ap = E.average_precision(s, ["_g"])
    row = m.join(auc, "_g", "left").join(ap.select("_g", "average_precision"), "_g", "left").collect()[0].asDict()
    return row


def forest_nodes(model: RandomForestClassificationModel, path: str, spark) -> DataFrame:
    """Node table of a saved forest: tree id, node id, children, split and class weights."""
    model.write().overwrite().save(path)
    return spark.read.parquet(f"{path}/data")
