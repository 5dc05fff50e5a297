"""Audit the gauge feed's reliability and how the ingestion rule handles its responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide import schemas
from raintide.config import DEFAULT_SCOPE, FeedScope
from raintide.functions import clock
from raintide.functions.nulls import is_distinct_from, all_not_null
from raintide.operators.runs import quantile_blocks, with_run_numbers
from raintide.sources import feed


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return the outcome and item count of each response."""
    n_items = F.when(F.col("outcome") == "readings", F.size("items")).otherwise(0)
    return feed.parse_responses(responses).select(
        "seq", "codestacao", "outcome", n_items.alias("n_items")
    )


def summarise_lateness_by_gauge(
    responses: DataFrame, scope: FeedScope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each gauge's deliveries by lateness, and its readings that never arrived in time."""
    days_late = clock.days_late(F.col("datahora"), F.col("landed_date"))
    lateness_buckets = {
        "n_today": days_late == 0,
        "n_yesterday": days_late.between(1, scope.late_days),
        "n_too_old": days_late > scope.late_days,
        "n_future": days_late < 0,
    }
    is_lost = F.col("n_today") + F.col("n_yesterday") == 0
    return (
        feed.extract_readings(responses, scope.zone)
        .filter(F.col("id_sensor") == scope.sensor)
        .groupBy(*schemas.READING_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in lateness_buckets.items()
            )
        )
        .groupBy("codestacao")
        .agg(
            *(F.sum(name).alias(name) for name in lateness_buckets),
            F.count_if(is_lost).alias("n_lost"),
        )
    )


def find_value_changes(observations: DataFrame) -> DataFrame:
    """Return the first row per reading key and each later row, by ``seq``, that changes ``valor``."""
    key = schemas.READING_KEY
    return (
        with_run_numbers(
            observations,
            key,
            "seq",
            quantile_blocks(observations, "seq"),
            ["seq", "valor"],
        )
        .filter(~all_not_null("previous") | is_distinct_from("previous.valor", "valor"))
        .select(
            *key,
            "seq",
            F.when(all_not_null("previous"), "corrected")
            .otherwise("new")
            .alias("change_kind"),
            F.col("previous.valor").alias("old_valor"),
            "valor",
        )
    )


def find_failure_runs(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find each gauge's runs of consecutive failed requests and their recovery times.

    A run continues while the previous request failed, so it includes the successful request
    that ends it.
    """
    failed = F.col("failed")
    requests = responses.select(
        "codestacao",
        "seq",
        "landed_at",
        "http_status",
        feed.is_failed_response().alias("failed"),
    )
    failure_seq = F.when(failed, F.col("seq"))

    def follows_failure(previous: Column, _: Column) -> Column:
        return previous["failed"]

    blocks = quantile_blocks(requests, "seq")
    return (
        with_run_numbers(
            requests, ["codestacao"], "seq", blocks, ["failed"], follows_failure
        )
        .groupBy("codestacao", "run_no")
        .agg(
            F.min("seq").alias("first_seq"),
            F.count_if(failed).alias("n_failures"),
            F.count_if(F.col("http_status").isNull()).alias("n_unanswered"),
            F.min_by("landed_at", failure_seq).alias("first_at"),
            F.max_by("landed_at", failure_seq).alias("last_at"),
            F.max(F.when(~failed, F.col("landed_at"))).alias("recovered_at"),
        )
        .filter(F.col("n_failures") >= min_failures)
        .drop("run_no")
    )
