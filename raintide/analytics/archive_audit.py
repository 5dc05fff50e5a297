"""Validate archived readings against their file names and the delivery log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics.readings import get_latest_values
from raintide.functions.nulls import is_distinct_from, all_not_null
from raintide.functions.rain import to_exact_depth, total_mm
from raintide.operators.days import distinct_days, on_days
from raintide.operators.joins import lookup_join
from raintide.operators.keyed import keep_last_per_key
from raintide.sources.archive import matches_file_date
from raintide.storage import materialize


def find_misfiled_readings(archived: DataFrame) -> DataFrame:
    """Return readings whose date does not match their file's date.

    These readings are never scored in the history. ``status`` indicates whether the files for
    the correct date contain the same value, a different value or no matching reading.
    """
    key = schemas.READING_KEY
    # Wrap the value in a struct for a null-safe join: a struct with a null field is not null.
    records = materialize(
        archived.select(
            "file_name", "line_no", *key, "valor", matches_file_date().alias("filed")
        )
    ).withColumn("value", F.struct("valor"))
    misfiled = records.filter(~F.col("filed")).drop("filed")
    filed_matches = lookup_join(
        records.filter("filed"), misfiled.select(*key).distinct(), key, "left_semi"
    )
    filed_values = materialize(filed_matches.select(*key, "value")).distinct()
    value_matches = filed_values.withColumn("twin", F.lit(True))
    key_matches = filed_values.select(*key).distinct().withColumn("rival", F.lit(True))

    flagged = lookup_join(
        lookup_join(misfiled, value_matches, [*key, "value"], "left"),
        key_matches,
        key,
        "left",
    )
    status = (
        F.when(F.col("twin"), "duplicate")
        .when(F.col("rival"), "differs")
        .otherwise("lost")
    )
    return flagged.select(
        "file_name",
        "line_no",
        "codestacao",
        "datahora",
        "valor",
        status.alias("status"),
    )


def reconcile_archive(archived: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile the archive with the delivery log per gauge and archived day.

    Counts matching, mismatched, archive-only and log-only readings, and sums each side's rainfall.
    """
    key = schemas.READING_KEY
    correctly_filed = archived.filter(matches_file_date()).select(
        *key, "file_name", "line_no", "valor"
    )
    archive_values = materialize(
        keep_last_per_key(correctly_filed, key, ["file_name", "line_no"]).select(
            *key, F.struct("valor").alias("archive")
        )
    )
    archive_days = distinct_days(archive_values, F.to_date("datahora"))
    log_values = get_latest_values(
        deliveries.filter(on_days(F.col("datahora"), archive_days))
    ).select(*key, F.struct("valor").alias("log"))
    return (
        archive_values.join(log_values, key, "full")
        .groupBy("codestacao", F.to_date("datahora").alias("local_date"))
        .agg(
            F.count_if(~all_not_null("log")).alias("n_archive_only"),
            F.count_if(~all_not_null("archive")).alias("n_log_only"),
            F.count_if(F.col("archive") == F.col("log")).alias("n_equal"),
            F.count_if(
                all_not_null("archive", "log") & is_distinct_from("archive", "log")
            ).alias("n_different"),
            total_mm(to_exact_depth(F.col("archive.valor"))).alias("archive_mm"),
            total_mm(to_exact_depth(F.col("log.valor"))).alias("log_mm"),
        )
    )
