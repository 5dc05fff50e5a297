"""Day-partitioned Parquet tables whose writes touch only the affected partitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raintide import schemas, storage
from raintide.operators.keyed import keep_last_per_key, union_stored_and_new
from raintide.operators.workload import repartition_by_range
from raintide.sinks.staging import StagingArea

HOUR = "hour_of_day"


@dataclass(frozen=True)
class DayTable:
    """A plain Parquet table partitioned by the column named in ``day``.

    ``key`` is the primary key and the sort order within each file. A key never spans two days.
    ``within_day`` lists additional partition columns.

    For tables updated throughout the day, set ``hourly_by`` to the key column holding the time of
    day. The table is then also partitioned by hour, so a late row rewrites one hour, not a day.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str
    key: Sequence[str]
    within_day: Sequence[str] = ()
    hourly_by: str | None = None

    def days(self) -> list[date]:
        """List the dates that have a partition."""
        prefix = f"{self.day}="
        names = storage.list_names(self.spark, self.path)
        days = [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
        return [date.fromisoformat(day) for day in days]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default. A missing day or table yields no rows."""
        stored_days = self._stored(days)
        return self._read(
            [self.path]
            if days is None and stored_days
            else map(self._folder, stored_days)
        )

    def has_hours(self) -> bool | None:
        """Return whether the stored days are partitioned by hour, or None if there are none."""
        for day in self.days()[:1]:
            names = storage.list_names(self.spark, self._folder(day))
            return any(name.startswith(HOUR) for name in names)
        return None

    def totals(self, days: Iterable[date] | None = None) -> dict[date, int]:
        """Return the row count per day for the given days, or all days by default."""
        counts = self.read(days).groupBy(F.to_date(self.day)).count()
        return dict(sorted(counts.collect()))

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against the stored data."""
        self._writer(self._by_day(df)).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from them.

        Set ``arranged`` to skip the shuffle when each task already holds only a few days.
        """
        self._publish(df.select(*self.schema.names) if arranged else self._by_day(df))

    def upsert(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        days: Sequence[date] | None = None,
        arranged: bool = False,
    ) -> None:
        """Upsert ``df``, which must have unique keys, keeping the latest row per key by ``order``.

        Rows are replaced in full, and ties go to the incoming row. Unchanged partitions are not
        rewritten. Pass ``days`` if the dates in ``df`` are already known, to avoid looking them
        up. See ``overwrite`` for ``arranged``.
        """
        self.recover()
        if days is not None and not days:
            return
        new_df = df.select(*self.schema.names)
        if not self._stored(days):
            self.overwrite(new_df, arranged)
            return
        with storage.scratch_tables(self.spark) as materialize:
            new_df = materialize(new_df)
            use_given_days = days is not None and not self.hourly_by
            paths = (
                map(self._folder, days)
                if use_given_days
                else self._partitions_of(new_df)
            )
            merged_df = materialize(
                self._merged(self._read_present(paths), new_df, order)
            )
            if changed_partitions := self._partitions_of(merged_df.filter("_changed")):
                self._rewrite(
                    merged_df.filter(self._partition().isin(changed_partitions))
                )

    def replace(self, scope_df: DataFrame, df: DataFrame, days: Sequence[date]) -> None:
        """Within ``days``, replace the stored rows that match ``scope_df`` with ``df``.

        Unlike an upsert, this also deletes matching rows that have no replacement in ``df``.
        """
        self.recover()
        new_df = df.select(*self.schema.names)
        if not self._stored(days):
            self.overwrite(new_df)
            return
        old_df = (
            self.read(days)
            .join(scope_df, scope_df.columns, "left_semi")
            .select(*new_df.columns)
        )
        deltas_df = old_df.withColumn("_step", F.lit(-1)).union(
            new_df.withColumn("_step", F.lit(1))
        )
        net_deltas_df = deltas_df.groupBy(*new_df.columns).agg(
            F.sum("_step").alias("_step")
        )
        with storage.scratch_tables(self.spark) as materialize:
            changes_df = materialize(net_deltas_df.filter(F.col("_step") != 0))
            changed_partitions = self._partitions_of(changes_df)
            if not changed_partitions:
                return
            unchanged_df = self._read_present(changed_partitions).join(
                changes_df, list(self.key), "left_anti"
            )
            inserts_df = changes_df.filter(F.col("_step") > 0).drop("_step")
            with storage.cached(unchanged_df.unionByName(inserts_df)) as output_df:
                emptied_partitions = set(changed_partitions).difference(
                    self._partitions_of(output_df)
                )
                self._rewrite(output_df)
        # Dynamic partition overwrite skips partitions with no output rows, so clear them here.
        empty_df = schemas.empty_table(self.spark, self.schema).drop(self.day)
        for path in sorted(emptied_partitions):
            empty_df.write.mode("overwrite").parquet(path)

    def compact(
        self, days: Sequence[date], key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Compact appended day partitions into fewer files, keeping the latest row per key."""
        self.recover()
        self._rewrite(keep_last_per_key(self.read(days), key, order))

    def recover(self) -> None:
        """Finish an interrupted rewrite, if there is one."""
        self._staging().recover()

    def _folder(self, day: str) -> str:
        return f"{self.path}/{self.day}={day}"

    def _hour(self) -> Column:
        return F.regexp_extract(
            F.col(self.hourly_by).cast("string"), r"(\d+):", 1
        ).cast("int")

    def _partition(self) -> Column:
        """Return a column expression for each row's partition path."""
        day_path = F.concat(F.lit(self._folder("")), F.col(self.day).cast("string"))
        return (
            F.concat(day_path, F.lit(f"/{HOUR}="), self._hour())
            if self.hourly_by
            else day_path
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths of ``df``. The date range bounds the result size."""
        return sorted(
            path for (path,) in df.select(self._partition()).distinct().collect()
        )

    def _partition_columns(self) -> list[str]:
        return [self.day, *self.within_day, *([HOUR] if self.hourly_by else [])]

    def _file_order(self) -> list[str]:
        return list(dict.fromkeys([*self._partition_columns(), *self.key]))

    def _with_hour(self, df: DataFrame) -> DataFrame:
        return df.withColumn(HOUR, self._hour()) if self.hourly_by else df

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return repartition_by_range(self._with_hour(df), *self._file_order())

    def _read(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return schemas.empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _read_present(self, paths: Iterable[str]) -> DataFrame:
        return self._read(path for path in paths if storage.exists(self.spark, path))

    def _merged(
        self, stored_df: DataFrame, new_df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Return the latest row per key, with ``_changed`` set for inserted or modified rows.

        Uses a union and a single range shuffle that preserves the file sort order. With a join,
        Spark would underestimate well-compressed days and collect them on the driver to broadcast.
        """
        row = F.struct(*self.schema.names)
        key_window = Window.partitionBy(*self._file_order())
        key_window = key_window.orderBy(*map(F.desc, [*order, "is_new"]))
        is_changed = F.col("is_new") & ~row.eqNullSafe(F.lead(row).over(key_window))
        return (
            self._in_ranges(union_stored_and_new(stored_df, new_df))
            .withColumns({"_rank": F.rank().over(key_window), "_changed": is_changed})
            .filter(F.col("_rank") == 1)
            .select(*self.schema.names, "_changed")
        )

    def _staging(self) -> StagingArea:
        def publish(staged_df: DataFrame) -> None:
            self._publish(self._in_ranges(staged_df))

        return StagingArea(self.spark, f"{self.path}/_staging", self.schema, publish)

    def _stored(self, days: Iterable[date] | None) -> list[date]:
        if days is None:
            return self.days()
        return [
            day
            for day in sorted(set(days))
            if storage.exists(self.spark, self._folder(day))
        ]

    def _rewrite(self, df: DataFrame) -> None:
        self._staging().write(df.select(*self.schema.names))

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalance to coalesce small days into few files and split large days across tasks.
        projected_df = df.select(*self.schema.names)
        if self.hourly_by:
            hourly_df = projected_df.withColumn(HOUR, self._hour())
            return hourly_df.hint("rebalance", self.day, HOUR).drop(HOUR)
        return projected_df.hint("rebalance", self.day)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = self._with_hour(df).sortWithinPartitions(*self._file_order())
        return sorted_df.write.partitionBy(*self._partition_columns())

    def _publish(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
