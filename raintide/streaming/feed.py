"""Streaming jobs that process responses from the gauge service."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide import schemas, storage
from raintide.analytics import feed_audit
from raintide.analytics.readings import with_local_date
from raintide.config import DEFAULT_SCOPE, UNKNOWN_LABEL, FeedScope
from raintide.functions.nulls import is_distinct_from, all_not_null
from raintide.jobs import ingest
from raintide.operators.days import distinct_days
from raintide.operators.joins import lookup_join, salted_lookup_join
from raintide.operators.keyed import keep_last_per_key
from raintide.sources import feed
from raintide.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class IngestStream(StreamJob):
    """Load each micro-batch into a readings store using the batch ingest, including reject handling."""

    reads_batch_once = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gauges: DataFrame,
        scope: FeedScope = DEFAULT_SCOPE,
    ) -> None:
        super().__init__(spark, path)
        self.gauges = gauges
        self.scope = scope
        self.store = ingest.reading_store(spark, f"{path}/readings", hourly=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest.load_responses(batch_df, self.gauges, self.store, self.scope)

    def result(self) -> DataFrame:
        return self.store.read()


class ReadingChangesStream(StreamJob):
    """Emit a change log of the new and corrected readings in the responses, in ``seq`` order.

    Each change is appended once. An out-of-order response is logged, and each change it invalidates
    gets a compensating entry that corrects it or marks it as ``withdrawn``. A backlog can therefore
    be processed in bounded batches, regardless of file order.
    """

    reads_batch_once = True

    CHANGE = schemas.schema(
        codestacao=schemas.STRING,
        datahora=schemas.TIMESTAMP_NTZ,
        seq=schemas.LONG,
        change_kind=schemas.STRING,
        old_valor=schemas.DOUBLE,
        valor=schemas.DOUBLE,
    )

    def __init__(
        self, spark: SparkSession, path: str, scope: FeedScope = DEFAULT_SCOPE
    ) -> None:
        super().__init__(spark, path)
        self.scope = scope
        key_cols = [*schemas.READING_KEY, "seq"]
        partition_schema = schemas.schema(
            local_date=schemas.DATE, batch_id=schemas.LONG
        )
        value_schema = schemas.schema(
            **{name: self.CHANGE[name].dataType for name in (*key_cols, "valor")}
        )
        entry_schema = schemas.schema(
            self.CHANGE, partition_schema, withdrawn=schemas.BOOLEAN
        )
        self.seen = self.table(
            "seen",
            schemas.schema(value_schema, partition_schema),
            "local_date",
            key_cols,
            True,
        )
        self.changes = self.table(
            "changes", entry_schema, "local_date", key_cols, by_batch=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        def with_partition_columns(df: DataFrame) -> DataFrame:
            return with_local_date(df).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )

        readings_df = feed.extract_readings(batch_df, self.scope.zone).filter(
            F.col("id_sensor") == self.scope.sensor
        )
        deduplicated_df = with_partition_columns(
            keep_last_per_key(readings_df, self.seen.key, ["item_no"])
        )
        with storage.scratch_tables(self.spark) as materialize:
            batch_values_df = materialize(
                deduplicated_df.select(*self.seen.schema.names)
            )
            days = distinct_days(batch_values_df, "local_date")
            batch_keys_df = batch_values_df.select(*schemas.READING_KEY).distinct()
            prior_values_df, prior_entries_df = (
                lookup_join(
                    df.filter(F.col("batch_id") < batch_id),
                    batch_keys_df,
                    batch_keys_df.columns,
                    "semi",
                )
                for df in (self.seen.read(days), self.changes.read(days))
            )
            target_df = feed_audit.find_value_changes(
                prior_values_df.union(batch_values_df)
            )
            entries_df = materialize(
                self._differences(target_df, self._standing(prior_entries_df))
            )
            if invalidated_count := entries_df.filter("overturns").count():
                logger.warning(
                    "batch %d: late responses overturn %d changes",
                    batch_id,
                    invalidated_count,
                )
            self.seen.overwrite(batch_values_df)
            self.changes.overwrite(with_partition_columns(entries_df))

    def _differences(self, target_df: DataFrame, active_df: DataFrame) -> DataFrame:
        key_cols = list(self.changes.key)
        details = F.struct("change_kind", "old_valor", "valor")
        return (
            target_df.select(*key_cols, details.alias("due"))
            .join(
                active_df.select(*key_cols, details.alias("standing")), key_cols, "full"
            )
            .filter(is_distinct_from("due", "standing"))
            .withColumns(
                {
                    "withdrawn": ~all_not_null("due"),
                    "overturns": all_not_null("standing"),
                }
            )
            .withColumn("details", F.coalesce("due", "standing"))
            .select(*key_cols, "details.*", "withdrawn", "overturns")
        )

    def _standing(self, entries_df: DataFrame) -> DataFrame:
        latest_df = keep_last_per_key(entries_df, self.changes.key, ["batch_id"])
        return latest_df.filter(~F.col("withdrawn")).select(*self.CHANGE.names)

    def result(self) -> DataFrame:
        return self._standing(self.changes.read())


class FeedHealthStream(StreamJob):
    """Count failed responses per state (``uf``) over three-hour sliding windows, in UTC.

    Spark's state store holds the counts, a few per ``uf`` and hour, and only the windows that a
    batch updates are written.
    """

    output_mode = "update"

    SPAN = schemas.schema(
        uf=schemas.STRING,
        span_start=schemas.TIMESTAMP_NTZ,
        n_responses=schemas.LONG,
        n_failed=schemas.LONG,
        n_no_result=schemas.LONG,
        failure_rate=schemas.DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str, gauges: DataFrame) -> None:
        super().__init__(spark, path)
        self.states = gauges.select("codestacao", "uf")
        table_schema = schemas.schema(self.SPAN, span_date=schemas.DATE)
        self.spans = self.table(
            "spans", table_schema, "span_date", ["uf", "span_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        responses_df = stream_df.select(
            "seq",
            "codestacao",
            "landed_at",
            feed.is_failed_response().alias("failed"),
            F.col("body").contains(feed.NO_RESULT_TEXT).alias("no_result"),
        )
        return (
            salted_lookup_join(
                responses_df,
                self.states,
                ["codestacao"],
                spread_by=F.col("seq"),
                how="left",
            )
            .fillna({"uf": UNKNOWN_LABEL})
            .groupBy("uf", F.window("landed_at", "3 hours", "1 hour"))
            .agg(
                F.count("*").alias("n_responses"),
                F.count_if("failed").alias("n_failed"),
                F.count_if(~F.col("failed") & F.col("no_result")).alias("n_no_result"),
            )
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_cols = {
            "span_start": F.col("window.start"),
            "span_date": F.to_date("window.start"),
            "failure_rate": F.col("n_failed") / F.col("n_responses"),
        }
        self.spans.upsert(batch_df.withColumns(derived_cols))

    def result(self) -> DataFrame:
        return self.spans.read().select(*self.SPAN.names)
