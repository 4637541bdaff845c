"""Crawl domain list: raw tab-separated lines -> typed domains -> per-TLD rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import folder_key, job_folder
from tessera.sources.tables import read_table


class RowCountMismatch(RuntimeError):
    """The stored table does not hold the rows that were written."""


def split_domain_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(domains, rejects) from raw lines. Repeated lines count once, also those that differ only
    in case or in what they end with.

    A line loses trailing carriage returns and spaces and splits on tabs. It is
    valid with exactly four fields, the first and fourth non-negative integers
    in digits, the second and third non-empty. Domain and top-level domain are
    lower-cased. Rejects keep the raw line.
    """
    raw = lines.select("line")
    fields = F.split(F.regexp_replace(F.col("line"), r"[\r ]+$", ""), "\t", -1)
    site = F.get(fields, 0)
    subs = F.get(fields, 3)
    site_id = site.try_cast("long")
    num = subs.try_cast("long")
    ok = ((F.size(fields) == 4) & site.rlike(r"^[0-9]+$") & subs.rlike(r"^[0-9]+$")
          & (F.get(fields, 1) != "") & (F.get(fields, 2) != "")
          & site_id.isNotNull() & num.isNotNull())
    labelled = raw.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    domains = labelled.filter("_ok").select(
        site_id.alias("site_id"), F.lower(F.get(fields, 1)).alias("domain"),
        F.lower(F.get(fields, 2)).alias("top_level_domain"), num.alias("num_subdomains")).distinct()
    rejects = labelled.filter(~F.col("_ok")).select("line").distinct()
    return domains, rejects


def ingest_domain_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Parse, store domains as Parquet (replacing earlier output) with rejects beside
    them, read the stored table back and check it holds the rows written.

    The written row count is observed during the write itself, so the parse
    runs once.
    """
    target = target.rstrip("/")
    domains, rejects = split_domain_lines(lines)
    written = Observation("domains_written")
    domains.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .parquet(f"{target}/domains")
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    stored = spark.read.parquet(f"{target}/domains")
    expected = written.get["rows"]
    found = stored.count()
    if found != expected:
        raise RowCountMismatch(f"stored {found} domain rows, wrote {expected}")
    return stored


def _ranked(per_tld: DataFrame, measure: str, k: int) -> DataFrame:
    top = per_tld.orderBy(F.col(measure).desc(), F.col("top_level_domain").asc()).limit(k)
    order = Window.orderBy(F.col(measure).desc(), F.col("top_level_domain").asc())
    return top.select(F.row_number().over(order).alias("rank"), "top_level_domain", measure)


def domains_per_tld(domains: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` top-level domains by number of distinct sites."""
    per = domains.groupBy("top_level_domain").agg(F.count_distinct("site_id").alias("domains"))
    return _ranked(per, "domains", k)


def subdomains_per_tld(domains: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` top-level domains by total subdomains."""
    per = domains.groupBy("top_level_domain").agg(F.sum("num_subdomains").alias("subdomains"))
    return _ranked(per, "subdomains", k)


def domains_per_tld_sql(spark: SparkSession, domains: DataFrame, k: int = 10) -> DataFrame:
    """The same ranking as ``domains_per_tld``, written in Spark SQL over a temp view."""
    domains.createOrReplaceTempView("crawl_domains")
    return spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY domains DESC, top_level_domain) AS INT) AS rank,
               top_level_domain, domains
        FROM (SELECT top_level_domain, count(DISTINCT site_id) AS domains
              FROM crawl_domains GROUP BY top_level_domain)
        ORDER BY domains DESC, top_level_domain LIMIT {int(k)}""")


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "domain_lines")


def ingest_domain_lines_job(spark, tables_dir):
    target = job_folder(spark, "crawl_domains", folder_key(tables_dir))
    return ingest_domain_lines(spark, _lines(spark, tables_dir), target)


def domain_line_rejects_job(spark, tables_dir):
    """Raw crawl lines that fail validation, kept verbatim."""
    return split_domain_lines(_lines(spark, tables_dir))[1]


def domains_per_tld_job(spark, tables_dir):
    return domains_per_tld(split_domain_lines(_lines(spark, tables_dir))[0])


def subdomains_per_tld_job(spark, tables_dir):
    return subdomains_per_tld(split_domain_lines(_lines(spark, tables_dir))[0])


def store_domain_directory(spark: SparkSession, domains: DataFrame, target: str) -> DataFrame:
    """Total sites and subdomains of every domain under its top-level domain, stored in order of
    its key (replacing earlier output), so that looking up one domain reads little."""
    directory = domains.groupBy("top_level_domain", "domain").agg(
        F.count_distinct("site_id").alias("sites"), F.sum("num_subdomains").alias("subdomains"))
    directory.sort("top_level_domain", "domain").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def look_up_domain(directory: DataFrame, domain: str, top_level_domain: str) -> DataFrame:
    """The directory's row for one domain, in any case; none if the crawl lacks it."""
    return directory.filter((F.col("top_level_domain") == top_level_domain.lower()) & (F.col("domain") == domain.lower()))


def domain_directory_job(spark, tables_dir):
    domains, _ = split_domain_lines(_lines(spark, tables_dir))
    return store_domain_directory(spark, domains, job_folder(spark, "domain_directory", folder_key(tables_dir)))
