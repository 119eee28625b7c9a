"""Dashboard figures kept current while raw complaint exports arrive.

An export holds new and revised complaints; a revision replaces all earlier
rows of its complaint. The figures are counts per month, answer, company,
issue and state. They are counted once over the stored table; after that,
every batch only writes what it changes: a revised complaint leaves its old
groups and enters its new ones. Changes, accepted versions and rejected
records are each stored under the number of their batch, so a batch that runs
again after a stop replaces its own rows and nothing is lost or counted twice.
Stored complaints and versions lie in logs by complaint, of which a batch reads
only the folders of its own complaints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redress.functions.text import year_month
from redress.session import cut_lineage, work_dir
from redress.sources.exports import parse_exports
from redress.sources.landing import read_stored
from redress.sources.tables import COMPLAINT_EXPORTS, read_table, table_path
from redress.streaming.logs import append_log, read_keys

GROUPS = ("month", "timely_response", "company", "issue", "state")
VERSION = ("exported_at", "export_id", "record_no")
_GROUP_FIELDS = ", ".join(f"{g} string" for g in GROUPS)
STORED_FIELDS = f"complaint_id long, {_GROUP_FIELDS}"
VERSION_FIELDS = f"complaint_id long, exported_at timestamp, export_id long, record_no int, {_GROUP_FIELDS}"
REJECTED_SCHEMA = "export_id long, record_no int, reason string, batch_id long"
COUNTS_SCHEMA = "dimension string, label string, n long, batch_id long"


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", year_month("date_received"))


def count_groups(rows: DataFrame, weight: str = "1") -> DataFrame:
    """``n`` rows for every ``dimension`` of GROUPS and ``label`` in it; ``weight`` may count rows negatively."""
    entries = F.explode(F.array(*[F.struct(F.lit(g).alias("dimension"), F.col(g).alias("label")) for g in GROUPS]))
    counted = rows.select(F.expr(weight).cast("long").alias("_w"), entries.alias("_e"))
    return counted.groupBy("_e.dimension", "_e.label").agg(F.sum("_w").alias("n"))


def _replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_dashboard_stream(spark: SparkSession, exports: str, complaints: DataFrame, base: str, files_per_batch: int = 8):
    """Start the stream of exports at ``exports`` (a path or pattern) over the stored ``complaints``.

    The stored table must stay as it is while the folder ``base`` is in use.
    """
    stored = _with_month(complaints).select("complaint_id", *GROUPS)
    append_log(stored, f"{base}/stored", "complaint_id", 0)
    count_groups(stored).write.mode("overwrite").parquet(f"{base}/stored_counts")
    source = spark.readStream.schema(COMPLAINT_EXPORTS).option("maxFilesPerTrigger", files_per_batch).parquet(exports)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = F.col("batch_id") < batch_id
        parsed = cut_lineage(_with_month(parse_exports(batch)))
        known = read_stored(session, f"{base}/rejected", REJECTED_SCHEMA).where(earlier).select("export_id", "record_no")
        rejected = parsed.where("reason is not null").select("export_id", "record_no", "reason")
        _replace_batch(rejected.join(known, ["export_id", "record_no"], "left_anti"), batch_id, f"{base}/rejected")

        version = F.struct(*VERSION)
        latest = F.max_by(F.struct(*VERSION, *GROUPS), version).alias("_r")
        new = parsed.where("reason is null").groupBy("complaint_id").agg(latest)
        log = read_keys(session, f"{base}/versions", VERSION_FIELDS, new.select("complaint_id"), before=batch_id)
        old = log.groupBy("complaint_id").agg(latest)
        both = new.join(old.withColumnRenamed("_r", "_old"), "complaint_id", "left")
        order = [F.struct(*[F.col(f"{side}.{c}") for c in VERSION]) for side in ("_r", "_old")]
        # A version that came late, after a newer one, changes nothing.
        won = cut_lineage(both.where(F.col("_old").isNull() | (order[0] > order[1])))
        entering = won.select("complaint_id", "_r.*")
        leaving = won.where("_old is not null").select("_old.*").select(*GROUPS)
        first = won.where("_old is null").select("complaint_id")
        replaced = read_keys(session, f"{base}/stored", STORED_FIELDS, first).select(*GROUPS)
        changes = count_groups(entering).union(count_groups(leaving.union(replaced), "-1"))
        changes = changes.groupBy("dimension", "label").agg(F.sum("n").alias("n")).where("n != 0")
        _replace_batch(changes, batch_id, f"{base}/changes")
        append_log(entering, f"{base}/versions", "complaint_id", batch_id)

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def figures(counts: DataFrame, top: int = 8) -> DataFrame:
    """Dashboard rows (``dataset``, ``position``, ``label``, ``value``) from counts per group."""

    def ranked(dataset: str, dimension: str, *order, limit: int | None = None) -> DataFrame:
        rows = counts.where(F.col("dimension") == dimension)
        # The months and answers are few; of companies and issues only the first are numbered.
        rows = rows.orderBy(*order).limit(limit) if limit else rows
        place = F.row_number().over(Window.orderBy(*order))
        return rows.select(F.lit(dataset).alias("dataset"), place.alias("position"), "label", F.col("n").alias("value"))

    def distinct(dimension: str):
        return F.count_if((F.col("dimension") == dimension) & F.col("label").isNotNull())

    label, size = F.col("label").asc_nulls_last(), F.col("n").desc()
    totals = F.array(
        F.struct(F.lit("total_complaints").alias("label"),
                 F.coalesce(F.sum(F.when(F.col("dimension") == "month", F.col("n"))), F.lit(0)).alias("value")),
        F.struct(F.lit("unique_companies").alias("label"), distinct("company").alias("value")),
        F.struct(F.lit("states_represented").alias("label"), distinct("state").alias("value")),
    )
    summary = counts.agg(totals.alias("_t")).select(F.posexplode("_t").alias("at", "_t")).select(
        F.lit("summary_stats").alias("dataset"), (F.col("at") + 1).alias("position"), "_t.label", "_t.value")
    return (
        ranked("monthly_trend", "month", label)
        .union(ranked("response_timeliness", "timely_response", label))
        .union(summary)
        .union(ranked("top_companies", "company", size, label, limit=top))
        .union(ranked("top_issues", "issue", size, label, limit=top))
    )


def current_figures(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard as of the last finished batch."""
    stored = spark.read.parquet(f"{base}/stored_counts")
    changes = read_stored(spark, f"{base}/changes", COUNTS_SCHEMA).select("dimension", "label", "n")
    counts = stored.union(changes).groupBy("dimension", "label").agg(F.sum("n").alias("n"))
    return figures(counts.where("n > 0"))


def live_dashboard_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Keep the dashboard's figures current over the stream of complaint exports; returns the last ones."""
    base = output or work_dir(spark, "live_dashboard")
    # As a pattern, the path may be one file as well as a folder of files.
    exports = table_path(tables_dir, "complaint_exports") + "*"
    start_dashboard_stream(spark, exports, read_table(spark, tables_dir, "complaints"), base).awaitTermination()
    return current_figures(spark, base)
