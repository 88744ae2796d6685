"""Sharding with a two-pass external shuffle, using only built-in Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all rows, which is split into
equal-sized contiguous shards. Rows cross the network once, and each task writes the bucket it shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.frames import column, pack_row, unpack_row, with_running_total
from botsieve.llm.text import let, null_to_empty
from botsieve.operators.joins import LookupTable
from botsieve.session import stage_as_parquet

BUCKET_BYTES = 128 * 1024 * 1024
# Per-row memory overhead on top of the text, including the row's share of the permutation.
ROW_OVERHEAD_BYTES = 512
COPIES_PER_TASK = 100_000


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory, partitioned as ``shard=N/``, and read it back.

    Each file contains a sorted, contiguous range of its shard's slots.
    """
    sharded_df = shuffle_into_shards(
        docs, num_shards, seed, bucket_bytes, id_col, text_col
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        docs.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*map(column, sharded_df.columns))
    )


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    Assignment is deterministic and independent of input partitioning. Identical texts are distributed like any others.
    Duplicate rows and rows with a null id each get their own slot. Input columns are preserved unless an output has
    the same name. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    row_bytes = (
        F.octet_length(null_to_empty(column(text_col))).cast("long")
        + ROW_OVERHEAD_BYTES
    )
    total_rows, total_bytes = docs.select(F.count("*"), F.sum(row_bytes)).first()
    num_buckets = max(num_shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucketed_df = _with_shuffle_hash(docs, id_col, seed).withColumn(
        "bucket", F.pmod("draw", F.lit(num_buckets)).cast("int")
    )

    # A bucket's permutation depends only on its row count, so compute it separately and co-partition it with the rows.
    counts_df = with_running_total(
        bucketed_df.groupBy("bucket").count(),
        [F.col("bucket")],
        F.col("count"),
        "start",
    )
    permutation = fisher_yates(
        F.col("count").cast("int"), F.xxhash64(F.lit(seed), "bucket")
    )
    positions_df = (
        counts_df.repartitionById(num_buckets, "bucket")
        .select("bucket", "start", F.posexplode(permutation).alias("arrival", "place"))
        .selectExpr("bucket", "arrival", "start + place AS position")
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("bucket").orderBy(F.asc_nulls_last("draw"))
        )
        - 1
    )
    sharded_df = (
        bucketed_df.unionByName(positions_df, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .withColumn("arrival", F.coalesce("arrival", index_in_bucket))
        .withColumn(
            "position", F.max("position").over(Window.partitionBy("bucket", "arrival"))
        )
        .filter("draw IS NOT NULL")
        .withColumn(
            "shard", F.expr(f"position * {num_shards} div {max(total_rows, 1)}")
        )
    )
    slot = F.expr(
        f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return unpack_row(sharded_df, {"shard": F.col("shard").cast("int"), "slot": slot})


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the final position of each of ``count`` items after a Fisher-Yates shuffle.

    Step t swaps position t with a random position in [0, t]. Spark arrays are immutable, and copying one per swap
    would take quadratic time. However, all swap targets are known up front: item t is placed at the target of step t,
    and the item at any position moves to position u at the next step u that targets it. Sorting these placements by
    position and step links each to its successor. Pointer jumping then resolves all chains at once, giving exactly
    the same result as sequential swaps.
    """
    steps = F.sequence(F.lit(0), count - 1)

    def make_placement(position: Column, step: Column, placement_id: Column) -> Column:
        return F.struct(
            position.cast("int").alias("place"),
            step.alias("since"),
            placement_id.alias("number"),
        )

    # Step t creates two placements: id t for the displaced item, and id count + t for item t.
    displaced = F.transform(steps, lambda step: make_placement(step, step, step))
    inserted = F.transform(
        steps,
        lambda step: make_placement(
            F.pmod(F.xxhash64(seed, step), step + 1), step, count + step
        ),
    )

    def link_placements(placements: Column) -> Column:
        def with_successor(current: Column, i: Column) -> Column:
            following = F.get(placements, i + 1)
            next_id = F.when(
                following["place"] == current["place"], following["since"]
            ).otherwise(current["number"])
            return F.struct(
                current["number"].alias("number"),
                next_id.alias("next"),
                current["place"].alias("place"),
            )

        return F.sort_array(F.transform(placements, with_successor))

    def resolve_positions(links: Column) -> Column:
        rounds = F.sequence(F.lit(0), F.ceil(F.log2(count)).cast("int"))
        final_ids = F.aggregate(
            rounds,
            links["next"],
            lambda pointers, _: F.transform(pointers, lambda i: pointers[i]),
        )
        return F.transform(
            F.slice(final_ids, count + 1, count),
            lambda placement_id: links[placement_id]["place"],
        )

    return let(
        let(F.sort_array(F.concat(displaced, inserted)), link_placements),
        resolve_positions,
    )


def _with_shuffle_hash(docs: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Return each packed ``row`` with a seeded hash, ``draw``. Duplicates are numbered so they hash independently."""
    packed_df = pack_row(docs, key=F.struct(column(id_col).alias("id")))
    id_hash = F.xxhash64(F.lit(seed), "key").alias("draw")
    duplicate_ids = LookupTable(
        packed_df.groupBy("key").count().filter("count > 1").select("key"), "key"
    )
    if not duplicate_ids.count:
        return packed_df.select("row", id_hash)
    # Spark cannot group by every type, so group by two serializations. The cast preserves what JSON rounds or replaces.
    row_json = F.to_json("row", {"timeZone": "UTC"})
    row_string = F.col("row").cast("string")
    counts_df = stage_as_parquet(
        duplicate_ids.join_to(packed_df, "left_semi")
        .groupBy(
            F.sha2(row_json, 256).alias("digest"),
            F.sha2(row_string, 256).alias("text_digest"),
        )
        .agg(F.first("row").alias("row"), F.count("*").alias("count"))
    )
    # Keep ``row`` last: generators prune unused columns by position, and Spark may later split ``row`` into its fields.
    duplicates_df = (
        counts_df.selectExpr(
            "digest",
            "count",
            f"explode(sequence(1L, count, {COPIES_PER_TASK}L)) AS first",
            "row",
        )
        .repartition("digest", "first")
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(first, least(first + {COPIES_PER_TASK - 1}, count)))"
            ),
        )
        .select("row", F.xxhash64(F.lit(seed), "digest", "copy").alias("draw"))
    )
    return (
        duplicate_ids.join_to(packed_df, "left_anti")
        .select("row", id_hash)
        .union(duplicates_df)
    )
