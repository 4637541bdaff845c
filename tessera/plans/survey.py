"""Developer survey: missingness, multi-label roles and majors, imputation, pay by experience.

"Answered" rows are those with both employment and developer type present;
most reports start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.impute import impute_alternating
from tessera.operators.profiling import (approx_quantiles, box_stats, exact_quantiles,
                                         null_profile)
from tessera.session import folder_key, job_folder
from tessera.sources.tables import read_table

# Developer roles and the case-sensitive text that marks them in dev_type.
ROLES = [("BackEnd", "back-end"), ("FrontEnd", "front-end"), ("FullStack", "full-stack"),
         ("Mobile", "mobile"), ("Admin", "administrator")]
# Major categories and the case-insensitive text that marks them in undergrad_major.
MAJORS = [("SocSci", "social science"), ("NatSci", "natural science"),
          ("CompSci", "computer science"), ("Dev", "development"),
          ("OtherEng", "another engineering"), ("NoMajor", "never declared")]
# Questions of a single year, so nearly always without an answer.
ONE_YEAR_COLUMNS = ["new_job_hunt", "new_job_hunt_research", "new_learn"]
PAY_CAP = 250000.0
SPARSE_PCT = 60.0


def answered(survey: DataFrame) -> DataFrame:
    return survey.filter(F.col("employment").isNotNull() & F.col("dev_type").isNotNull())


def survey_null_profile(survey: DataFrame) -> DataFrame:
    """Per column: present, missing, percent missing and whether it is over 60% missing."""
    return null_profile(survey, sparse_above=SPARSE_PCT).drop("position")


def survey_missingness(survey: DataFrame) -> DataFrame:
    """Per country: rows, and rows missing employment and developer type."""
    return (survey.filter(F.col("country").isNotNull()).groupBy("country")
            .agg(F.count(F.lit(1)).alias("respondents"),
                 F.count_if(F.col("employment").isNull()).alias("missing_employment"),
                 F.count_if(F.col("dev_type").isNull()).alias("missing_dev_type")))


def survey_employment_by_country(survey: DataFrame) -> DataFrame:
    """Answered survey rows per country and employment status."""
    return (answered(survey).filter(F.col("country").isNotNull())
            .groupBy("country", "employment").agg(F.count(F.lit(1)).alias("respondents")))


def _labels(text, labels: list[tuple[str, str]], case_sensitive: bool):
    """Array of the labels whose marker text occurs in ``text``."""
    probe = text if case_sensitive else F.lower(text)
    return F.filter(F.array(*[F.when(probe.contains(F.lit(marker)), F.lit(name))
                              for name, marker in labels]), lambda v: v.isNotNull())


def survey_roles(survey: DataFrame) -> DataFrame:
    """Respondents per country in each of five overlapping roles."""
    rows = answered(survey).filter(F.col("country").isNotNull())
    roles = rows.select("country", F.explode(_labels(F.col("dev_type"), ROLES, True)).alias("role"))
    return roles.groupBy("country", "role").agg(F.count(F.lit(1)).alias("respondents"))


def survey_pay_by_role_and_country(survey: DataFrame) -> DataFrame:
    """Per country and developer role (as in ``survey_roles``): answered rows with pay,
    and the exact median pay."""
    rows = answered(survey).filter(F.col("country").isNotNull())
    roles = rows.select("country", "converted_comp",
                        F.explode(_labels(F.col("dev_type"), ROLES, True)).alias("role"))
    return exact_quantiles(roles, ["country", "role"], "converted_comp", [0.5],
                           ["median_pay"]).withColumnRenamed("n", "respondents")


def backfill_majors(rows: DataFrame) -> DataFrame:
    """A missing major takes the respondent's next answer from a later year."""
    later = (Window.partitionBy("respondent_id").orderBy("year")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.withColumn("undergrad_major",
                           F.first("undergrad_major", ignorenulls=True).over(later))


def survey_majors(survey: DataFrame) -> DataFrame:
    """Six major categories per year after back-filling from later answers."""
    rows = backfill_majors(answered(survey))
    cats = rows.select("year", F.explode(_labels(F.col("undergrad_major"), MAJORS, False))
                       .alias("category"))
    return cats.groupBy("year", "category").agg(F.count(F.lit(1)).alias("respondents"))


def missing_major_by_year(survey: DataFrame) -> DataFrame:
    """Answered rows per year and how many lack an undergraduate major."""
    return (answered(survey).groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("undergrad_major").isNull()).alias("missing_major")))


def survey_experience_box_by_year(survey: DataFrame) -> DataFrame:
    """Box-plot statistics per year for professional experience and for pay."""
    rows = answered(survey)
    longer = rows.select("year", F.inline(F.array(
        F.struct(F.lit("years_code_pro").alias("measure"), F.col("years_code_pro").alias("value")),
        F.struct(F.lit("converted_comp").alias("measure"), F.col("converted_comp").alias("value")))))
    return box_stats(longer, ["year", "measure"], "value")


def impute_survey_pay(survey: DataFrame) -> DataFrame:
    """Experience and pay of answered rows, missing values filled by alternating fits."""
    rows = answered(survey).select("respondent_id", "year", "years_code_pro", "converted_comp")
    return impute_alternating(rows, "years_code_pro", "converted_comp")


def prepare_survey(survey: DataFrame) -> DataFrame:
    """The survey ready for analysis: answered rows without the questions of a single year, later
    majors carried back, and missing experience and pay imputed, with a flag for each."""
    rows = backfill_majors(answered(survey).drop(*ONE_YEAR_COLUMNS))
    rows = rows.withColumns({"experience_imputed": F.col("years_code_pro").isNull(), "pay_imputed": F.col("converted_comp").isNull()})
    return impute_alternating(rows, "years_code_pro", "converted_comp").select(
        "respondent_id", "year", "country", "employment", "dev_type", "undergrad_major", "years_code_pro", "converted_comp",
        "experience_imputed", "pay_imputed")


def store_prepared_survey(spark: SparkSession, survey: DataFrame, target: str) -> DataFrame:
    """Store the prepared survey and how much of each dropped column was missing, replacing earlier output."""
    target = target.rstrip("/")
    null_profile(survey, ONE_YEAR_COLUMNS).drop("position").coalesce(1).write.mode("overwrite").parquet(f"{target}/dropped_columns")
    prepare_survey(survey).write.mode("overwrite").parquet(f"{target}/survey")
    return spark.read.parquet(f"{target}/survey")


class RepeatedEdgeError(ValueError):
    """Quantile bin edges coincide, so the bins are not well defined."""


def survey_pay_by_experience(imputed: DataFrame, bins: int = 5) -> DataFrame:
    """Pay box statistics in ``bins`` experience quantile bins, pay capped at 250,000.

    Edges are percentiles with linear interpolation; bin k holds (edge k-1,
    edge k] and bin 1 also the minimum. The edges are a handful of numbers,
    read to the driver so a repeated edge fails the job with a clear message.
    """
    rows = imputed.filter(F.col("converted_comp") <= F.lit(PAY_CAP))
    probs = [i / bins for i in range(bins + 1)]
    names = [f"e{i}" for i in range(len(probs))]
    found = exact_quantiles(rows.withColumn("_all", F.lit(0)), ["_all"], "years_code_pro",
                            probs, names).first()
    if found is None:
        raise RepeatedEdgeError("no rows to bin")
    edges = [found[n] for n in names]
    if len(set(edges)) != len(edges):
        raise RepeatedEdgeError(f"repeated experience bin edges: {edges}")
    x = F.col("years_code_pro")
    bin_no = F.lit(1)
    for e in edges[1:-1]:
        bin_no = bin_no + F.when(x > F.lit(e), 1).otherwise(0)
    binned = rows.withColumn("bin", bin_no.cast("int"))
    # Imputed pay is never null, so the box statistics' n is the bin's row count.
    stats = box_stats(binned, ["bin"], "converted_comp").withColumnRenamed("n", "rows")
    bounds = binned.sparkSession.createDataFrame(
        [(k, float(edges[k - 1]), float(edges[k])) for k in range(1, bins + 1)],
        "bin int, lower double, upper double")
    return (stats.join(F.broadcast(bounds), "bin")
            .select("bin", "lower", "upper", "rows", "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", "outliers").orderBy("bin"))


def survey_train_split(survey: DataFrame, seed: int = 0, train_share: float = 0.1) -> DataFrame:
    """Repeatable split: a row's side depends only on (respondent_id, year) and the seed."""
    h = F.pmod(F.xxhash64(F.col("respondent_id"), F.col("year"), F.lit(seed)), F.lit(1_000_000))
    side = F.when(h < F.lit(int(train_share * 1_000_000)), "train").otherwise("test")
    return answered(survey).select("respondent_id", "year", side.alias("split"))


def approx_pay_quantiles(survey: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate pay quartiles and 90th percentile per year and country.

    Built on a bounded, mergeable quantile sketch per group (see
    ``approx_quantiles``), combined map-side, so a country holding most
    respondents never needs its rows in one task's memory.
    """
    rows = survey.filter(F.col("converted_comp").isNotNull() & F.col("country").isNotNull())
    return approx_quantiles(rows, ["year", "country"], "converted_comp",
                            [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"], accuracy)


def _survey(spark, tables_dir):
    return read_table(spark, tables_dir, "dev_survey")


def survey_null_profile_job(spark, tables_dir):
    return survey_null_profile(_survey(spark, tables_dir))


def survey_missingness_job(spark, tables_dir):
    return survey_missingness(_survey(spark, tables_dir))


def survey_employment_by_country_job(spark, tables_dir):
    return survey_employment_by_country(_survey(spark, tables_dir))


def survey_roles_job(spark, tables_dir):
    return survey_roles(_survey(spark, tables_dir))


def survey_majors_job(spark, tables_dir):
    return survey_majors(_survey(spark, tables_dir))


def missing_major_by_year_job(spark, tables_dir):
    return missing_major_by_year(_survey(spark, tables_dir))


def survey_experience_box_by_year_job(spark, tables_dir):
    return survey_experience_box_by_year(_survey(spark, tables_dir))


def impute_survey_pay_job(spark, tables_dir):
    return impute_survey_pay(_survey(spark, tables_dir))


def survey_pay_by_experience_job(spark, tables_dir):
    return survey_pay_by_experience(impute_survey_pay(_survey(spark, tables_dir)))


def survey_train_split_job(spark, tables_dir):
    return survey_train_split(_survey(spark, tables_dir))


def approx_pay_quantiles_job(spark, tables_dir):
    return approx_pay_quantiles(_survey(spark, tables_dir))


def survey_pay_by_role_and_country_job(spark, tables_dir):
    return survey_pay_by_role_and_country(_survey(spark, tables_dir))


def prepare_survey_job(spark, tables_dir):
    return store_prepared_survey(spark, _survey(spark, tables_dir), job_folder(spark, "prepared_survey", folder_key(tables_dir)))
