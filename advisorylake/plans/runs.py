"""Run bookkeeping: per-feed sync marks and stored table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.plans import exploits, ghsa, nvd, osv
from advisorylake.session import prepare, read_table
from advisorylake.sinks.runs import feed_marks


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's sync mark: the start time of its latest successful run."""
    prepare(spark)
    return feed_marks(read_table(spark, data_dir, "sync_runs"))


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of the stored tables after the loads.

    The archives are checked as for a load, but only their ids are written.
    """

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")

    prepare(spark)
    gh = ghsa.valid_rows(ghsa.checked_batch(read_table(spark, data_dir, "ghsa_members"), ["id"]))
    by_class = gh.agg(
        F.count_if(F.col("review_class") == "github-reviewed").alias("r"),
        F.count_if(F.col("review_class") == "unreviewed").alias("u"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("ghsa_github-reviewed").alias("table_name"), F.col("r").alias("n_rows")),
                F.struct(F.lit("ghsa_unreviewed").alias("table_name"), F.col("u").alias("n_rows")),
            )
        )
    )
    return (
        one("cves", nvd.loaded_cves(spark, data_dir))
        .unionByName(one("osv", osv.osv_batch(read_table(spark, data_dir, "osv_members"), ["id"])))
        .unionByName(by_class)
        .unionByName(one("exploits", exploits.sync_exploits(spark, data_dir)))
    )


# DuckDB SQL (tables as views) stating the result of sync_progress.
SYNC_PROGRESS_SQL = """
SELECT lower(regexp_replace(feed, '^\\s+|\\s+$', '', 'g')) AS feed,
       timezone('UTC', max(started_at)) AS mark
FROM sync_runs
WHERE succeeded
GROUP BY 1
"""
