"""Model jobs: narrative vectors, topic clusters, sampling, splits, the issue classifier and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import answers as A
from redress.operators import classify as C
from redress.operators import topics as T
from redress.operators.meaning import RANK, fit_term_space
from redress.operators.narratives import eligible_narratives
from redress.operators.prompts import company_prompts
from redress.operators.similar import similar_complaints
from redress.session import cut_lineage, work_dir
from redress.sources.sinks import write_clusters, write_sentiment_csv
from redress.sources.tables import read_table


def _complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaints")


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "narrative_embeddings")


def collect_model_answers_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The sentiment model's current answer for every complaint sent to it; answered ones are also written as CSV."""
    base = output or work_dir(spark, "model_answers")
    attempts = A.read_batch_replies(read_table(spark, tables_dir, "model_calls"), read_table(spark, tables_dir, "model_call_texts"))
    answers = A.current_answers(attempts)
    answers.write.mode("overwrite").parquet(f"{base}/answers")
    written = spark.read.schema(answers.schema).parquet(f"{base}/answers")
    write_sentiment_csv(written.where("error IS NULL"), f"{base}/sentiment")
    return written


def current_company_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text generator's current summary of every company, or why there is none."""
    return A.current_summaries(_complaints(spark, tables_dir), read_table(spark, tables_dir, "generator_replies"))


def embed_narratives_job(spark: SparkSession, tables_dir: str, dim: int = RANK) -> DataFrame:
    """Unit vectors of every eligible cleaned narrative, close to each other where narratives mean alike."""
    texts = eligible_narratives(_complaints(spark, tables_dir)).select("complaint_id", "narrative_clean")
    space = fit_term_space(texts, "narrative_clean", dim)
    return texts.select("complaint_id", "narrative_clean", space.embed(F.col("narrative_clean")).alias("embedding"))


def topic_clustering_job(
    spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42, n_init: int = 10, output: str | None = None
) -> DataFrame:
    """Cluster the stored vectors of eligible narratives; write the cluster table and its reports."""
    complaints = _complaints(spark, tables_dir)
    embeddings = _embeddings(spark, tables_dir)
    ids = T.embedded_eligible_ids(complaints, embeddings)
    points = T.vectors(embeddings.join(ids, "complaint_id", "left_semi"))
    assignments = T.cluster_points(points, k, seed, n_init)
    table = T.cluster_table(complaints, assignments)
    base = output or work_dir(spark, "topic_clusters")
    write_clusters(table, f"{base}/clusters")
    written = spark.read.parquet(f"{base}/clusters")
    T.cluster_sizes(written).write.mode("overwrite").parquet(f"{base}/sizes")
    T.cluster_examples(written).write.mode("overwrite").parquet(f"{base}/examples")
    return written.select(
        "complaint_id", "company", "product", "issue", "narrative_clean", F.col("topic_cluster_id").cast("int")
    )


def similar_complaints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar other complaints of every embedded complaint."""
    return similar_complaints(_embeddings(spark, tables_dir))


def sample_complaints_job(spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    ids = T.eligible_rows(_complaints(spark, tables_dir)).select("complaint_id")
    return T.sample_ids(ids, n, seed)


def train_test_split_job(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return T.split_ids(_embeddings(spark, tables_dir), test_size, seed)


def labelled_vectors(complaints: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Vectors with the issue of their complaint; an id with several issues takes the greatest."""
    issues = complaints.select("complaint_id", "issue").distinct().groupBy("complaint_id").agg(
        F.max("issue").alias("label")
    )
    return T.vectors(embeddings).join(issues, "complaint_id")


def issue_predictions(spark: SparkSession, tables_dir: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    rows = labelled_vectors(_complaints(spark, tables_dir), _embeddings(spark, tables_dir))
    split = T.split_ids(rows, test_size, seed)
    rows = cut_lineage(rows.join(split, "complaint_id"))
    if rows.where(F.col("split") == "train").isEmpty():
        return rows.select("complaint_id", "label", F.lit(None).cast("string").alias("prediction")).limit(0)
    model = C.fit_issue_classifier(rows.where(F.col("split") == "train"))
    return C.predict_issues(model, rows.where(F.col("split") == "test"))


def issue_classifier_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fit on the training split, predict the test split, and write predictions and report."""
    base = output or work_dir(spark, "issue_classifier")
    issue_predictions(spark, tables_dir).write.mode("overwrite").parquet(f"{base}/predictions")
    predictions = spark.read.parquet(f"{base}/predictions")
    C.classification_report(predictions).write.mode("overwrite").parquet(f"{base}/report")
    return predictions


def issue_classifier_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classification_report(issue_predictions(spark, tables_dir))


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classification_report(C.company_prior_predictions(_complaints(spark, tables_dir)))


def company_summary_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_prompts(_complaints(spark, tables_dir))


# Reference SQL (DuckDB dialect) of the company-prior baseline report.
CLASSIFICATION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT complaint_id, company, issue FROM complaints WHERE company IS NOT NULL),
ci AS (SELECT company, issue, COUNT(*) AS n FROM r GROUP BY company, issue),
prior AS (SELECT company, issue AS prediction FROM (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY n DESC, issue) AS rn FROM ci) WHERE rn = 1),
p AS (SELECT r.issue AS label, prior.prediction FROM r JOIN prior USING (company)),
classes AS (SELECT label AS class FROM p UNION SELECT prediction FROM p),
sup AS (SELECT label AS class, COUNT(*) AS support FROM p GROUP BY label),
pre AS (SELECT prediction AS class, COUNT(*) AS predicted FROM p GROUP BY prediction),
hit AS (SELECT label AS class, COUNT(*) AS tp FROM p WHERE label = prediction GROUP BY label),
m AS (SELECT c.class, coalesce(sup.support, 0) AS support, coalesce(pre.predicted, 0) AS predicted,
             coalesce(hit.tp, 0) AS tp
      FROM classes c LEFT JOIN sup USING (class) LEFT JOIN pre USING (class) LEFT JOIN hit USING (class)),
k AS (SELECT class, support,
             CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM m),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM k),
n AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE label = prediction) AS tp FROM p)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', tp / n, tp / n, tp / n, n FROM n
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support),
                 SUM(f1 * support) / SUM(support), (SELECT n FROM n) FROM f
"""
