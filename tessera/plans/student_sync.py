"""Stored learner tables that follow the registry: learners are added, updated, moved and removed.

The clean table and the quarantine are kept as versions. A run writes both tables of the next
version and then one small commit record, which switches them in together; readers always take
the newest committed version. A run that stops before that leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import check_foreign_key, check_primary_key, enforce, union_checks
from tessera.plans.students import AS_OF, enrich_students, prepare_paths, split_students
from tessera.session import new_run_id, stage_table

KINDS = ["added", "changed", "moved", "removed", "unchanged"]
COMMIT = "version bigint, folder string, " + ", ".join(f"{kind} bigint" for kind in KINDS)


def sync_history(spark: SparkSession, target: str) -> DataFrame:
    """One row per committed version: its number and folder, and how many learners its run added,
    changed, moved between the tables, removed and left alone."""
    try:
        return spark.read.schema(COMMIT).parquet(f"{target.rstrip('/')}/commits/*")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT)


def read_learners(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame] | None:
    """The clean and the quarantine table of the newest version, if there is one."""
    newest = sync_history(spark, target).orderBy(F.col("version").desc()).first()
    if newest is None:
        return None
    return tuple(spark.read.parquet(f"{newest['folder']}/{name}") for name in ("clean", "quarantine"))


def store_learners(clean: DataFrame, quarantine: DataFrame, target: str, changes: dict[str, int]) -> None:
    """Write both tables as the next version and switch to it."""
    spark, target = clean.sparkSession, target.rstrip("/")
    version = 1 + (sync_history(spark, target).agg(F.max("version")).first()[0] or 0)
    folder = f"{target}/versions/{version}_{new_run_id()[:8]}"
    clean.write.parquet(f"{folder}/clean")
    quarantine.write.parquet(f"{folder}/quarantine")
    commit = spark.createDataFrame([(version, folder, *[changes.get(kind, 0) for kind in KINDS])], COMMIT)
    commit.coalesce(1).write.mode("overwrite").parquet(f"{target}/commits/{version}")


def _side(clean: DataFrame, quarantine: DataFrame, columns: list[str], name: str) -> DataFrame:
    """All learners by uuid, each with its table and its whole row."""
    both = (clean.withColumn("_held", F.lit(False))
            .unionByName(quarantine.withColumn("_held", F.lit(True)), allowMissingColumns=True))
    return both.select("uuid", F.struct("_held", *columns).alias(name))


def learner_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Each learner's uuid and what happens to it between two states of the tables."""
    columns = sorted({*after[0].columns, *after[1].columns})
    old, new = _side(*before, columns, "_old"), _side(*after, columns, "_new")
    kind = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
            .when(F.col("_old._held") != F.col("_new._held"), "moved")
            .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("changed"))
    return old.join(new, "uuid", "full").select("uuid", kind.alias("kind"))


def sync_students(spark: SparkSession, students: DataFrame, paths: DataFrame, jobs: DataFrame, target: str,
                  as_of: str = AS_OF) -> dict[str, int]:
    """Bring the tables below ``target`` in line with the registry; how many learners changed how.

    The clean table then holds every complete learner, enriched with career path and job, and the
    quarantine every incomplete one with a reason. Job ids, career path ids and uuids are checked
    first, and nothing is written if a check fails or if no learner has changed.
    """
    clean, incomplete = split_students(students, as_of)
    clean = stage_table(enrich_students(clean, paths, jobs), "synced_students")
    incomplete = stage_table(incomplete, "synced_incomplete_students")
    enforce(union_checks([
        check_primary_key(clean.select("uuid").union(incomplete.select("uuid")), "uuid", "unique_uuid"),
        check_foreign_key(clean, jobs, "job_id", "job_id", "job_id_fk"),
        check_foreign_key(clean, prepare_paths(paths), "current_career_path_id", "career_path_id", "career_path_fk")]))
    before = read_learners(spark, target) or (clean.limit(0), incomplete.limit(0))
    counted = learner_changes(before, (clean, incomplete)).groupBy("kind").count().collect()
    changes = dict.fromkeys(KINDS, 0) | {row["kind"]: row["count"] for row in counted}
    if any(n for kind, n in changes.items() if kind != "unchanged") or read_learners(spark, target) is None:
        store_learners(clean, incomplete, target, changes)
    return changes
