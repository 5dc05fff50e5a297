"""Contiguous, size-balanced sharding based on global prefix sums of document sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.llm.prefix_sums import midpoint_bucket, with_prefix_sums

# Per-record overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8


def record_size() -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the record header size."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_HEADER_BYTES
    )


def text_group_key() -> Column:
    """Return a hash key that groups equal texts in pseudorandom order. Null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and zero-based ``slot`` in that shard.

    Documents are sorted by ``group`` and ``doc_id``, nulls first, and split at evenly spaced byte
    offsets. A group no larger than the largest document is never split; larger groups may span
    shards. Shard sizes therefore differ from the mean by at most the largest document's size.

    Every row gets a unique slot, including duplicate rows. With too few documents some shards stay
    empty, and empty input returns no rows.

    Args:
        size: A positive size per row. Defaults to ``record_size``.
        group: Defaults to ``text_group_key``. Pass ``doc_id`` to preserve document order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough_columns = documents.drop("size", "shard", "slot").columns
    keyed_df = documents.select(
        F.struct(
            *(f"`{name.replace('`', '``')}`" for name in passthrough_columns)
        ).alias("document"),
        (text_group_key() if group is None else group).alias("group"),
        "doc_id",
        (record_size() if size is None else size).cast("long").alias("size"),
    )
    ranked_df, total_size = with_prefix_sums(keyed_df, ["group", "doc_id"])
    ranked_df = ranked_df.withColumn(
        "shard", midpoint_bucket(F.col("offset"), F.col("size"), total_size, num_shards)
    )
    ranked_df = _reassign_split_groups(ranked_df, total_size, num_shards)

    first_ranks_df = ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return ranked_df.join(F.broadcast(first_ranks_df), "shard").select(
        "document.*",
        "size",
        "shard",
        (F.col("rank") - F.col("first_rank")).alias("slot"),
    )


def write_shards(documents: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Write the documents as Parquet, partitioned by ``shard``. ``path`` must not already exist.

    Returns the manifest: ``shard``, ``n_documents`` and ``n_bytes``.
    """
    sharded_df = assign_shards(documents, num_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("n_bytes")
    )


def _reassign_split_groups(
    sharded_df: DataFrame, total_size: int, num_shards: int
) -> DataFrame:
    """Move each small split group (at most one per boundary) to the shard holding its midpoint."""
    max_document_size = sharded_df.agg(F.max("size")).first()[0] or 0
    should_reassign = (F.min("shard") < F.max("shard")) & (
        F.sum("size") <= max_document_size
    )
    target_shard = midpoint_bucket(
        F.min("offset"), F.sum("size"), total_size, num_shards
    )
    reassignments_df = sharded_df.groupBy("group").agg(
        F.when(should_reassign, target_shard).alias("home")
    )
    reassignments_df = reassignments_df.filter(
        F.col("home").isNotNull()
    ).withColumnRenamed("group", "moved")
    joined_df = sharded_df.join(
        F.broadcast(reassignments_df), F.col("group").eqNullSafe(F.col("moved")), "left"
    )
    return joined_df.withColumn("shard", F.coalesce("home", "shard")).drop(
        "moved", "home"
    )
