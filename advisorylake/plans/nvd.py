"""NVD and EPSS queries over landed feed tables.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected. The cves table is built the way an
NVD poll applies pages: within a page the first valid element of an id
counts, and a later page replaces the stored row of its id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.functions.times import parse_utc
from advisorylake.operators import cve as cveops
from advisorylake.operators.dedupe import keep_first, keep_last
from advisorylake.schemas import CVE_COLUMNS
from advisorylake.session import prepare, read_table
from advisorylake.sources import epss as epss_source
from advisorylake.sources import nvd as nvd_source

KEYS = ["page_no", "pos"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "nvd_pages")


def read_nvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NVD element with page, position, validity and the reason it was rejected."""
    return nvd_source.read_nvd(_pages(spark, data_dir))


def _valid(spark, data_dir) -> DataFrame:
    return nvd_source.valid_cves(_pages(spark, data_dir))


def flatten_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid element as a flattened CVE row, keyed by page and position, score 0.0."""
    return cveops.flatten_cve(_valid(spark, data_dir), keep=KEYS)


def cve_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid element's normalised English description."""
    return _valid(spark, data_dir).select(*KEYS, "id", cveops.description().alias("description"))


def cve_cvss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid element's preferred NVD-sourced CVSS metric."""
    return (
        _valid(spark, data_dir)
        .select(*KEYS, "id", cveops.preferred_cvss().alias("m"))
        .select(*KEYS, "id", *[F.col("m")[f].alias(f) for f in cveops.CVSS_FIELDS])
    )


def cve_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid element's distinct weakness pairs in first-seen order."""
    return _valid(spark, data_dir).select(*KEYS, "id", cveops.weaknesses().alias("weaknesses"))


def cve_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the configurations: one row per numbered combination."""
    valid = _valid(spark, data_dir).withColumnRenamed("id", "cveid")
    return cveops.combination_rows(valid, keys=[*KEYS, "cveid"])


def cve_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact combination count of each valid element, computed without expanding."""
    return _valid(spark, data_dir).select(*KEYS, "id", cveops.combination_count().alias("n_combinations"))


def cve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid element's distinct vulnerable products in first-seen order."""
    return _valid(spark, data_dir).select(
        *KEYS, "id", cveops.vulnerable_products().alias("vulnerable_product")
    )


def first_cve_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid element of each id over all pages, by page then position."""
    valid = _valid(spark, data_dir).select("id", *KEYS, F.col("cve.lastModified").alias("last_modified"))
    return keep_first(valid, ["id"], [F.col("page_no"), F.col("pos")])


def duplicate_cve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one valid element; the row count is the audit figure."""
    return (
        _valid(spark, data_dir)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def cves_modified_in_range(
    spark: SparkSession,
    data_dir: str,
    lo: str = "2026-10-01T00:00:00",
    hi: str = "2026-12-31T00:00:00",
) -> DataFrame:
    """Valid elements whose lastModified, read as UTC, lies in [lo, hi]."""
    modified = parse_utc(F.col("cve.lastModified"))
    return (
        _valid(spark, data_dir)
        .select(*KEYS, "id", modified.alias("last_modified"))
        .filter(F.col("last_modified").between(F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))))
    )


def read_epss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored entry of every readable EPSS response."""
    prepare(spark)
    return epss_source.read_epss(read_table(spark, data_dir, "epss_responses"))


def _scores(spark, data_dir) -> DataFrame:
    return epss_source.latest_scores(read_epss(spark, data_dir))


def cve_epss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest exploit score of every distinct valid CVE id, 0.0 when missing or unreadable."""
    ids = _valid(spark, data_dir).select("id").distinct()
    return epss_source.attach_scores(ids, _scores(spark, data_dir)).select("id", "epss_score")


def winning_elements(valid: DataFrame) -> DataFrame:
    """Per id, the element a page-ordered load keeps: the last page, first position in it."""
    return keep_last(valid, ["id"], [F.col("page_no"), -F.col("pos")])


def build_cves(valid: DataFrame, scores: DataFrame) -> DataFrame:
    """The stored cves table from valid elements and latest scores."""
    # Flattened first, so that the unused parts of the records are not shuffled.
    flat = winning_elements(cveops.flatten_cve(valid, keep=KEYS).drop("epss_score"))
    return epss_source.attach_scores(flat, scores).select(*CVE_COLUMNS)


def sync_nvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cves table after loading every page in order, with exploit scores."""
    return build_cves(_valid(spark, data_dir), _scores(spark, data_dir))


def loaded_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and published text of every row of the cves table, without shuffling the other columns."""
    elements = _valid(spark, data_dir).select("id", *KEYS, F.col("cve.published").alias("published"))
    return winning_elements(elements).select("id", "published")


def cve_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page changed in the cves table: new CVEs, and the fields that differ for known ones."""
    return version_changes(cveops.flatten_cve(_valid(spark, data_dir), keep=KEYS))


def version_changes(elements: DataFrame) -> DataFrame:
    """Each CVE's first version, and every later one that differs from the version before it.

    A page's first element of an id is its version there. Only one version and
    its predecessor are held at a time, however many a CVE has.
    """
    compared = [c for c in CVE_COLUMNS if c not in ("id", "last_modified", "epss_score")]
    versions = keep_first(elements, ["id", "page_no"], [F.col("pos")])
    before = F.lag(F.struct(*compared)).over(Window.partitionBy("id").orderBy("page_no"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared])
    )
    new = F.col("before").isNull()
    return (
        versions.withColumn("before", before)
        .select(
            "id",
            "page_no",
            F.when(new, "new").otherwise("changed").alias("change"),
            F.when(new, F.array().cast("array<string>")).otherwise(differing).alias("changed_fields"),
            F.col("before.cvss_base_score").alias("old_score"),
            F.col("cvss_base_score").alias("new_score"),
            "last_modified",
        )
        .filter((F.col("change") == "new") | (F.size("changed_fields") > 0))
    )


def build_configurations(valid: DataFrame) -> DataFrame:
    """The stored configurations table: one row per id, its combinations or []."""
    return winning_elements(valid).select(
        F.col("id").alias("cveid"), cveops.configuration_list().alias("configuration")
    )


def nvd_configurations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configurations table matching the cves table row for row."""
    return build_configurations(_valid(spark, data_dir))


def backfill_windows(
    spark: SparkSession, data_dir: str, start_year: int = 2016, end_year: int = 2027, days: int = 120
) -> DataFrame:
    """Loaded CVEs per half-open window of ``days`` from 1 Jan ``start_year`` to 1 Jan ``end_year``.

    Windows with no CVE appear with 0; the last window ends at the span's end.
    """
    cves = loaded_cves(spark, data_dir)
    return count_per_window(spark, cves, start_year, end_year, days)


def count_per_window(spark: SparkSession, cves: DataFrame, start_year: int, end_year: int, days: int) -> DataFrame:
    start = dt.datetime(start_year, 1, 1)
    end = dt.datetime(end_year, 1, 1)
    n_windows = -(-(end - start).days // days)
    step_us = days * 86_400_000_000
    start_ts = F.to_timestamp(F.lit(start.isoformat()))
    end_ts = F.to_timestamp(F.lit(end.isoformat()))
    windows = spark.range(n_windows).select(
        F.col("id").cast("int").alias("window_no"),
        F.timestamp_add("DAY", F.col("id") * days, start_ts).alias("window_start"),
        F.least(F.timestamp_add("DAY", (F.col("id") + 1) * days, start_ts), end_ts).alias("window_end"),
    )
    published = parse_utc(F.col("published"))
    counts = (
        cves.select(published.alias("ts"))
        .filter((F.col("ts") >= start_ts) & (F.col("ts") < end_ts))
        .select(
            ((F.unix_micros("ts") - F.unix_micros(start_ts)) / F.lit(step_us)).cast("long").cast("int").alias("window_no")
        )
        .groupBy("window_no")
        .agg(F.count(F.lit(1)).alias("n_cves"))
    )
    return windows.join(counts, "window_no", "left").select(
        "window_no", "window_start", "window_end", F.coalesce("n_cves", F.lit(0)).cast("bigint").alias("n_cves")
    )


def nvd_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected elements of each page with their reasons, and pages that can't be read, as an alerting feed."""
    return nvd_source.quarantine_summary(_pages(spark, data_dir))


def cves_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded CVEs per UTC publication year, the figure a backfill is sized by.

    Counts rows of the cves table whose published text reads as a UTC time;
    unreadable times are left out. Only years with CVEs appear.
    """
    cves = loaded_cves(spark, data_dir)
    published = parse_utc(F.col("published"))
    return (
        cves.select(F.year(published).alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_cves"))
    )


def cves_in_time_range(
    spark: SparkSession,
    data_dir: str,
    lo: str = "2024-01-01T00:00:00",
    hi: str = "2024-12-31T23:59:59.999",
) -> DataFrame:
    """Loaded CVEs whose published time, read as UTC, lies in [lo, hi]."""
    cves = loaded_cves(spark, data_dir)
    return cves.select("id", parse_utc(F.col("published")).alias("published")).filter(
        F.col("published").between(F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi)))
    )

# DuckDB SQL (tables as views) stating the result of read_epss.
READ_EPSS_SQL = """
SELECT response_no, CAST(i - 1 AS INTEGER) AS pos,
       json_extract_string(item, '$.cve') AS cve, json_extract_string(item, '$.epss') AS epss,
       json_extract_string(item, '$.percentile') AS percentile, json_extract_string(item, '$.date') AS date
FROM (SELECT response_no, unnest(json_extract(body, '$.data[*]')) AS item,
             generate_subscripts(json_extract(body, '$.data[*]'), 1) AS i
      FROM epss_responses
      WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY')
"""
