"""Issue classification from narrative vectors, and classification reports.

The classifier is multinomial logistic regression with an L2 penalty of
``1 / n_train`` on unstandardised features (the usual C = 1 setting), fitted
on the training split only. Labels are indexed from the training rows, so
every prediction is a label seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.session import cut_lineage


def fit_issue_classifier(train: DataFrame, max_iter: int = 1000):
    """Fit on rows of (features, label)."""
    n_train = train.count()
    indexer = StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="alphabetAsc").fit(train)
    lr = LogisticRegression(
        featuresCol="features", labelCol="_label_idx", predictionCol="_pred_idx", family="multinomial",
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False, maxIter=max_iter,
    )
    to_label = IndexToString(inputCol="_pred_idx", outputCol="prediction", labels=indexer.labels)
    return Pipeline(stages=[indexer, lr, to_label]).fit(train)


def predict_issues(model, rows: DataFrame) -> DataFrame:
    """complaint_id, label and predicted label of each row."""
    return model.transform(rows).select("complaint_id", "label", "prediction")


def classification_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Classes are the union of true and predicted labels; a metric whose
    denominator is 0 is 0.
    """
    pairs = predictions.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    # The confusion counts (at most classes squared rows) feed every metric; compute them once.
    pairs = cut_lineage(pairs)
    support = pairs.groupBy(F.col("t").alias("class")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("class")).agg(F.sum("n").alias("predicted"))
    hits = pairs.where(F.col("t") == F.col("p")).groupBy(F.col("t").alias("class")).agg(F.sum("n").alias("tp"))
    classes = support.join(predicted, "class", "full_outer").join(hits, "class", "left").select(
        "class",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per_class = classes.select("class", precision.alias("precision"), recall.alias("recall"), "support", "tp")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per_class = per_class.withColumn("f1", f1)
    totals = per_class.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n")), F.lit(0.0))

    def weighted(c: str):
        return F.coalesce(F.try_divide(F.col(c), F.col("n").cast("double")), F.lit(0.0))

    summary = totals.select(
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                     F.col("n").cast("bigint").alias("support")),
            F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                     F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support")),
            F.struct(F.lit("weighted avg").alias("class"), weighted("wp").alias("precision"),
                     weighted("wr").alias("recall"), weighted("wf").alias("f1"), F.col("n").cast("bigint").alias("support")),
        ))
    )
    rows = per_class.select("class", "precision", "recall", "f1", "support")
    return rows.unionByName(summary)


def company_prior_predictions(complaints: DataFrame) -> DataFrame:
    """Baseline: predict each complaint's issue as its company's most frequent issue (ties by issue)."""
    rows = complaints.where(F.col("company").isNotNull()).select("complaint_id", "company", "issue").distinct()
    counts = rows.groupBy("company", "issue").agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("company").orderBy(F.col("_n").desc(), F.col("issue").asc_nulls_last())
    prior = counts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
        "company", F.col("issue").alias("prediction")
    )
    return rows.join(prior, "company").select("complaint_id", F.col("issue").alias("label"), "prediction")
