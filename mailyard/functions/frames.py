"""DataFrame building blocks used across operators: sized broadcasts,
skew-safe positions, one-row combines and de-duplication of copied rows."""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.session import checkpoint_dir, new_run_dir

# Row bound under which a dimension side (campaigns, templates, files, audience
# specs) is broadcast. Above it the join is left to a shuffle join, where AQE
# may still broadcast at runtime from measured sizes or split skewed keys.
BROADCAST_MAX_ROWS = 200_000


_row_counts: "weakref.WeakKeyDictionary[DataFrame, tuple[int, int]]" = weakref.WeakKeyDictionary()


def rows_up_to(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, exact up to ``limit`` (``limit + 1`` means "more").

    Every task counts its own rows and only the counts meet. The answer is
    remembered for this DataFrame object, so base tables are counted once per job.
    """
    try:
        n, counted_to = _row_counts[df]
        if n <= counted_to or limit <= counted_to:
            return min(n, limit + 1)
    except (KeyError, TypeError):
        pass
    n = min(df.count(), limit + 1)
    try:
        _row_counts[df] = (n, limit)
    except TypeError:
        pass
    return n


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    ``bound`` is a table with at least as many rows as ``df`` (``df`` is a
    filter or projection of it, or keyed by its unique key); its count is the
    proof, which avoids computing ``df`` just to count it. Without ``bound``
    the rows of ``df`` itself are counted. Above the
    bound the join is left to a shuffle join, which AQE may still turn into a
    broadcast from measured sizes or split where keys are skewed.
    """
    if rows_up_to(bound if bound is not None else df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


# Rows of 64 id flags each that are broadcast at most (about 100 MB).
ID_FLAGS_BROADCAST_MAX_ROWS = 2_000_000


def join_ids(df: DataFrame, column: str, ids: DataFrame, max_rows: int = ID_FLAGS_BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of ``df``'s ``column`` with the ``id`` of another table of which nothing else is needed.

    64 neighbouring ids share one row of flags, so that millions of ids can be
    broadcast and ``df`` stays where it is. Ids that lie too far apart for that
    are joined by a shuffle. An id that occurs more than once matches as often.
    """
    copies = ids.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    each = copies.select("id", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    flags = save(
        each.groupBy(F.expr("shiftright(id, 6)").alias("_block"), "_copy")
        .agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 AS int)))").alias("_flags"))
        .where(F.col("_block").isNotNull())
        .drop("_copy")
    )
    key = F.col(column).cast("bigint")
    found = df.withColumn("_block", F.shiftright(key, 6)).join(broadcast_if_small(flags, max_rows), "_block")
    return found.where(F.getbit("_flags", key.bitwiseAND(F.lit(63))) == 1).select(*df.columns)


def distinct_by_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per id for tables whose repeated rows are exact copies.

    Rows equal in their id are identical, so the distinct rows of a projection
    that includes the id are one row per id. Projecting first keeps the
    shuffle to the columns the caller needs.
    """
    return df.select(*columns).distinct()


def combine_one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into a single row.

    Written as a union followed by an aggregate rather than a join, so no
    cartesian product appears in the plan.
    """
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    columns = []
    for part in parts:
        columns.extend(part.columns)
    return merged.agg(*[F.max(c).alias(c) for c in columns])


# Largest group numbered by an ordinary window (one task per group).
SMALL_GROUP_ROWS = 200_000


def add_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
    small_group_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (within ``group_cols`` if given).

    ``order`` must end with a unique key so positions are well defined.
    Groups of at most ``small_group_rows`` rows (the whole frame, without
    groups) are numbered by a window partitioned by group, a proven bound per
    task. Larger groups are range-partitioned on (group, order), so one very
    large group is spread over many tasks instead of being sorted in one:
    each task numbers its rows and the per-task counts (at most one row per
    task and group) give each block its starting offset through a small
    running sum. The bound comes from the session setting
    ``mailyard.smallGroupRows`` when not given (default 200,000).
    """
    if small_group_rows is None:
        small_group_rows = int(df.sparkSession.conf.get("mailyard.smallGroupRows", str(SMALL_GROUP_ROWS)))
    if not group_cols:
        if rows_up_to(df, small_group_rows) <= small_group_rows:
            return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return _ranged_positions(df, order, (), name, num_partitions)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_pos_size"))
    large = sizes.where(F.col("_pos_size") > small_group_rows).select(*group_cols)
    if large.limit(1).count() == 0:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))
    # Few groups can exceed the bound (rows / bound at most), so they broadcast.
    large = F.broadcast(large.withColumn("_pos_large", F.lit(True)))
    tagged = df.join(large, list(group_cols), "left")
    small_part = tagged.where(F.col("_pos_large").isNull()).drop("_pos_large")
    large_part = tagged.where(F.col("_pos_large")).drop("_pos_large")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    small_done = small_part.withColumn(name, F.row_number().over(w).cast("bigint")).select(*df.columns, name)
    large_done = _ranged_positions(large_part, order, group_cols, name, num_partitions)
    return small_done.unionByName(large_done)


def _ranged_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str],
    name: str,
    num_partitions: int | None,
) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos_m", F.monotonically_increasing_id())
        .withColumn("_pos_p", F.shiftright(F.col("_pos_m"), 33))
    )
    # The row numbers depend on the sampled range bounds, which may differ if
    # the shuffle runs again (another branch of the plan, a lost executor).
    # A reliable checkpoint fixes them once: both the block counts and the
    # rows below read the same saved numbering.
    checkpoint_dir(spark)
    marked = numbered.checkpoint(eager=True)
    blocks = marked.groupBy(*group_cols, "_pos_p").agg(
        F.min("_pos_m").alias("_pos_m0"), F.count(F.lit(1)).alias("_pos_n")
    )
    running = Window.partitionBy(*group_cols).orderBy("_pos_p").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "_pos_before", F.coalesce(F.sum("_pos_n").over(running), F.lit(0))
    ).drop("_pos_n")
    if not group_cols:
        # At most one row per partition: a proven bound.
        blocks = F.broadcast(blocks)
    blocks = blocks.select(
        *[F.col(c).alias(f"_pos_g_{i}") for i, c in enumerate(group_cols)],
        "_pos_p",
        "_pos_m0",
        "_pos_before",
    )
    cond = marked["_pos_p"] == blocks["_pos_p"]
    for i, c in enumerate(group_cols):
        cond = cond & marked[c].eqNullSafe(blocks[f"_pos_g_{i}"])
    joined = marked.join(blocks, cond)
    position = F.col("_pos_m") - F.col("_pos_m0") + F.lit(1) + F.col("_pos_before")
    return joined.select(*df.columns, position.cast("bigint").alias(name))


def running_total_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str = "total_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row in ``order`` (0 for the first).

    ``order`` must end with a unique key. Rows are range-partitioned on the
    order and saved; each partition's sum gives its offset through a running
    sum over one row per partition, and a window partitioned by partition
    adds the sum of earlier rows inside it. No step gathers all rows in one
    task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rt_m", F.monotonically_increasing_id())
        .withColumn("_rt_p", F.shiftright(F.col("_rt_m"), 33))
    )
    checkpoint_dir(spark)
    marked = numbered.checkpoint(eager=True)
    blocks = marked.groupBy("_rt_p").agg(F.sum(value).alias("_rt_sum"))
    earlier_blocks = Window.orderBy("_rt_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven broadcast bound.
    offsets = F.broadcast(
        blocks.select("_rt_p", F.coalesce(F.sum("_rt_sum").over(earlier_blocks), F.lit(0)).alias("_rt_offset"))
    )
    earlier_rows = Window.partitionBy("_rt_p").orderBy("_rt_m").rowsBetween(Window.unboundedPreceding, -1)
    inside = marked.withColumn("_rt_inside", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    total = F.col("_rt_offset") + F.col("_rt_inside")
    return inside.join(offsets, "_rt_p").select(*df.columns, total.alias(name))


def number_saved_rows(saved: DataFrame, name: str = "row_number") -> DataFrame:
    """Dense 1-based numbers for the rows of a checkpointed frame, in no promised order.

    A frame returned by ``checkpoint()`` reads fixed partitions with a fixed
    row order, so each row's partition index and position within it are the
    same every time it is read. Offsets come from per-partition counts (one
    row per partition, broadcast), so no shuffle of the rows is needed.
    """
    m = saved.withColumn("_num_m", F.monotonically_increasing_id()).withColumn(
        "_num_p", F.shiftright(F.col("_num_m"), 33)
    )
    counts = m.groupBy("_num_p").agg(F.min("_num_m").alias("_num_m0"), F.count(F.lit(1)).alias("_num_n"))
    w = Window.orderBy("_num_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_num_before", F.coalesce(F.sum("_num_n").over(w), F.lit(0))).drop("_num_n")
    numbered = m.join(F.broadcast(offsets), "_num_p")
    value = F.col("_num_m") - F.col("_num_m0") + F.lit(1) + F.col("_num_before")
    return numbered.select(*saved.columns, value.cast("bigint").alias(name))


def save(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once with a reliable checkpoint (cuts its lineage)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_columns(df: DataFrame, job: str) -> DataFrame:
    """Materialise ``df`` once as Parquet in the shared work folder, so later steps read only the columns they use."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The limit is planned as a per-partition top-k followed by a merge of at
    most k rows per partition, so the ranking window only sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_name, F.row_number().over(w).cast("int"))


def sorted_slice(
    df: DataFrame,
    order: Sequence[Column],
    first: int,
    last: int,
    name: str = "position",
    in_memory_limit: int = 100_000,
) -> DataFrame:
    """Rows at positions first..last (1-based, inclusive) in ``order``.

    Shallow slices use a top-k plan; deep ones number every row with
    ``add_positions`` so no task holds more than its share.
    """
    if last < first:
        return add_positions(df, order, name=name).where(F.lit(False))
    if last <= in_memory_limit:
        return top_k(df, last, order, rank_name=name).where(F.col(name) >= first).withColumn(
            name, F.col(name).cast("bigint")
        )
    return add_positions(df, order, name=name).where(F.col(name).between(first, last))
