"""Topic clustering of complaint narratives with MLlib k-means, and reports on clusters.

Vectors are either the stored sentence embeddings or, when those are absent,
hashed TF-IDF vectors of the cleaned narratives (Weinberger et al., 2009)
scaled to unit length. K-means runs several seeded starts on cached vectors
and keeps the fit with the lowest within-cluster sum of squares. Cluster ids
carry no meaning of their own, so they are renumbered by cluster size
(largest first), ties by smallest member complaint_id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.text import prefix_chars
from redress.operators.narratives import clean_narratives, has_text
from redress.session import cut_lineage

MIN_WORDS = 5


def eligible_rows(complaints: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Complaint rows whose narrative has at least ``min_words`` words after cleaning."""
    cleaned = clean_narratives(complaints.where(has_text()))
    return cleaned.where(F.col("narrative_word_count") >= min_words)


def embedded_eligible_ids(complaints: DataFrame, embeddings: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Distinct ids that have a stored vector and an eligible narrative."""
    ids = eligible_rows(complaints, min_words).select("complaint_id").distinct()
    return embeddings.select("complaint_id").join(ids, "complaint_id", "left_semi").distinct()


def embed_texts(texts: DataFrame, text_col: str = "narrative_clean", dim: int = 384) -> DataFrame:
    """Unit-length hashed TF-IDF vectors of ``text_col`` as an ``embedding`` float array; an empty table has none to weigh terms by."""
    if texts.isEmpty():
        return texts.withColumn("embedding", F.lit(None).cast("array<float>"))
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"(?U)\w+", gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim)
    tokenized = tf.transform(tokens.transform(texts))
    idf = IDF(inputCol="_tf", outputCol="_tfidf").fit(tokenized)
    unit = Normalizer(inputCol="_tfidf", outputCol="_unit", p=2.0).transform(idf.transform(tokenized))
    return unit.withColumn("embedding", vector_to_array("_unit", "float32")).drop("_tokens", "_tf", "_tfidf", "_unit")


def best_kmeans(
    points: DataFrame,
    k: int = 8,
    seed: int = 42,
    n_init: int = 10,
    max_iter: int = 300,
    init_mode: str = "random",
    parallel_fits: int = 4,
):
    """Fit k-means from ``n_init`` seeds (``seed``, ``seed + 1``, ...) and keep the lowest cost.

    ``points`` needs a ``features`` vector column. It is checkpointed, not
    cached: MLlib then caches its own vector form for each fit instead of
    converting cached rows on every pass. They lie in one partition a core at
    most: every task of every pass reports to Spark's driver, so more tasks
    would send it more without being faster. ``parallel_fits`` fits run as
    concurrent Spark jobs, which bounds the copies in memory. Each fit runs
    to convergence (no centre moves), so the kept centres are the means of
    their members. Random initial centres are the default: on
    near-orthogonal sentence vectors the k-means|| seeding tends to leave
    single-point clusters and a higher cost.
    """
    points = cut_lineage(points).coalesce(points.sparkSession.sparkContext.defaultParallelism)

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, initMode=init_mode,
                       featuresCol="features", predictionCol="_cluster").fit(points)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        fits = list(pool.map(fit, range(n_init)))
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def cluster_points(points: DataFrame, k: int = 8, seed: int = 42, n_init: int = 10) -> DataFrame:
    """``complaint_id`` and renumbered ``topic_cluster_id`` for every point; without points there are no rows."""
    if points.isEmpty():
        return points.select("complaint_id", F.lit(0).alias("topic_cluster_id"))
    model = best_kmeans(points, k, seed, n_init)
    assigned = model.transform(points).select("complaint_id", "_cluster")
    stats = assigned.groupBy("_cluster").agg(F.count(F.lit(1)).alias("_size"), F.min("complaint_id").alias("_first"))
    # One row per cluster (k rows): the renumbering table is bounded by k.
    renumber = stats.select(
        "_cluster",
        (F.row_number().over(Window.orderBy(F.col("_size").desc(), F.col("_first").asc())) - 1)
        .cast("int").alias("topic_cluster_id"),
    )
    return assigned.join(F.broadcast(renumber), "_cluster").select("complaint_id", "topic_cluster_id")


def vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("complaint_id", array_to_vector("embedding").alias("features"))


def cluster_table(complaints: DataFrame, assignments: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Distinct (complaint_id, company, product, issue, narrative_clean) of eligible rows, with their cluster."""
    rows = eligible_rows(complaints, min_words).select("complaint_id", "company", "product", "issue", "narrative_clean")
    return rows.distinct().join(assignments, "complaint_id")


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Complaints per cluster, largest first; each complaint_id counts once."""
    per = assignments.select("complaint_id", "topic_cluster_id").distinct()
    return (
        per.groupBy("topic_cluster_id")
        .agg(F.count(F.lit(1)).alias("size"))
        .orderBy(F.col("size").desc(), F.col("topic_cluster_id").asc())
    )


def cluster_examples(clusters: DataFrame, n: int = 2, chars: int = 150) -> DataFrame:
    """The first ``n`` (complaint_id, narrative_clean) of each cluster, cut to ``chars`` code points."""
    pairs = clusters.select("topic_cluster_id", "complaint_id", "narrative_clean").distinct()
    order = Window.partitionBy("topic_cluster_id").orderBy("complaint_id", "narrative_clean")
    firsts = pairs.withColumn("example_no", F.row_number().over(order).cast("int")).where(F.col("example_no") <= n)
    return firsts.select("topic_cluster_id", "example_no", "complaint_id", prefix_chars("narrative_clean", chars).alias("example"))


def cluster_issue_crosstab(clusters: DataFrame) -> DataFrame:
    """Distinct (complaint_id, issue) counts per cluster and issue, with the share of the cluster."""
    pairs = clusters.select("topic_cluster_id", "complaint_id", "issue").distinct()
    counts = pairs.groupBy("topic_cluster_id", "issue").agg(F.count(F.lit(1)).alias("count"))
    cluster_total = F.sum("count").over(Window.partitionBy("topic_cluster_id"))
    return counts.select("topic_cluster_id", "issue", "count", (F.col("count") / cluster_total).alias("share"))


def sample_ids(ids: DataFrame, n: int | None = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) ids, chosen by a seeded hash of each id: the same ids for the same seed
    whatever the partitioning or row order. Planned as a bounded top-k."""
    keyed = ids.select("complaint_id").distinct().withColumn("_h", F.xxhash64(F.lit("sample"), F.lit(seed), "complaint_id"))
    ordered = keyed.orderBy("_h", "complaint_id")
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.select("complaint_id")


def split_ids(ids: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """'train' or 'test' per distinct id from a seeded hash of the id alone; no shuffle of rows."""
    unit = F.pmod(F.xxhash64(F.lit("split"), F.lit(seed), F.col("complaint_id")), F.lit(1 << 40)) / float(1 << 40)
    return ids.select("complaint_id").distinct().select(
        "complaint_id", F.when(unit < test_size, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )
