"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs" (2013), and uses only DataFrame functions. Linked documents start evenly distributed. Each
sweep proposes moving them to the shard with most of their neighbours, and quotas limit how many
moves are applied. Unlinked documents are assigned last to even out the shard sizes.
"""

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.runtime.scratch import materialize, short_lived_tables

# Quotas use aggregates per shard pair, so the shard count bounds the data collected to the driver.
MAX_SHARDS = 512
_MAX_MOVE_GROUPS = MAX_SHARDS**2
_LOTS_PER_GAIN, _GAIN_LEVELS = 32, 4
_ROWS_PER_BUCKET = 100_000


def link_equal_values(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Link each row (``source``) to the smallest key with the same ``value_col`` (``target``).

    A group produces at most one link per row, regardless of its size. Null values are ignored.
    """
    non_null = rows.select(
        F.col(key).alias("source"), F.col(value_col).alias("value")
    ).dropna()
    min_keys = non_null.groupBy("value").agg(F.min("source").alias("target"))
    linked = skew_lookup_join(
        non_null, min_keys, ["value"], salted=hot_keys(non_null, "value")
    )
    return linked.filter(F.col("source") != F.col("target")).drop("value")


def assign_balanced_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    size: str = "size",
    slack: float = 0.01,
    max_sweeps: int = 12,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign each distinct integer ``key`` in ``docs`` a ``shard`` and a consecutive ``slot`` in it.

    Shard sizes differ from the mean by about one document, or by up to ``slack`` times the mean if
    nearly all documents have links. A sweep never increases the edge cut. Groups too large for one
    shard are split. The result is independent of the input partitioning.

    Rows with a null key and all other input columns are dropped. Rows that share a key count as one
    document with their summed ``size``. Sizes that are null or below one count as one.

    Args:
        links: Pairs of keys in ``source`` and ``target``. Direction, duplicates, self-loops, nulls
            and unknown keys are ignored.
        tolerance: Stop once a sweep reduces the edge cut by at most this fraction of all links.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    with short_lived_tables(docs.sparkSession) as checkpoint:
        edges = checkpoint(_symmetrize_edges(links))
        nodes = checkpoint(
            _build_nodes(docs.select(key, size).toDF("id", "size"), edges)
        )
        linked_size = F.when(F.col("is_linked"), F.col("size"))
        totals = nodes.agg(F.count("*"), F.sum("size"), F.sum(linked_size)).first()
        num_nodes, total_size, total_linked_size = (value or 0 for value in totals)
        bucket_bits = max(8, (num_nodes // _ROWS_PER_BUCKET).bit_length())

        mean_load = total_linked_size / num_shards
        margin = max(total_size - total_linked_size, slack * total_size) / num_shards
        assignments = checkpoint(
            _assign_by_capacity(
                nodes.filter("is_linked"), [mean_load] * num_shards, bucket_bits
            )
        )
        loads = _get_shard_loads(assignments, num_shards)
        gain_threshold = tolerance * edges.count() / 2
        for sweep in range(max_sweeps):
            has_capacity = [load < mean_load + margin / 2 for load in loads]
            moves = checkpoint(
                _select_independent_moves(
                    checkpoint(_propose_moves(assignments, edges, has_capacity, sweep)),
                    edges,
                )
            )
            quotas, loads, gain = _compute_move_quotas(
                moves, loads, mean_load - margin, mean_load + margin
            )
            if gain:
                assignments = checkpoint(
                    _apply_moves(assignments, moves, quotas, num_shards)
                )
            if gain <= gain_threshold:
                break

        capacities = _water_fill_capacities(loads, total_size - total_linked_size)
        assignments = checkpoint(
            assignments.union(
                _assign_by_capacity(
                    nodes.filter(~F.col("is_linked")), capacities, bucket_bits
                )
            )
        )
        with_slots = _add_prefix_sum(assignments, ["shard"], F.lit(1), bucket_bits)
        return materialize(
            with_slots.select("id", "shard", "before").toDF(key, "shard", "slot")
        )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    directed = links.select(
        F.col("source").cast("bigint"), F.col("target").cast("bigint")
    )
    edges = directed.union(directed.select("target", "source")).toDF("id", "neighbour")
    return edges.filter(F.col("id") != F.col("neighbour")).distinct()


def _build_nodes(sizes: DataFrame, edges: DataFrame) -> DataFrame:
    node_sizes = sizes.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.sum(F.greatest(F.col("size").cast("bigint"), F.lit(1))).alias("size")
    )
    linked_ids = edges.select("id").distinct().withColumn("is_linked", F.lit(True))
    return (
        node_sizes.dropna().join(linked_ids, "id", "left").fillna({"is_linked": False})
    )


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array that is constant-folded into one literal, avoiding a JVM call per value."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _add_prefix_sum(
    rows: DataFrame, group_cols: list[str], weight: Column, bucket_bits: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` within each group, in hash order.

    Groups are bucketed by the leading hash bits, so a window partition holds at most one bucket's
    rows, or one row per bucket.
    """
    hashed = rows.withColumns(
        {"place": F.xxhash64("id", *group_cols), "weight": weight}
    )
    bucketed = hashed.withColumn("bucket", F.shiftright("place", 64 - bucket_bits))
    bucket_keys = [*group_cols, "bucket"]

    def exclusive_sum(partition_cols: list, *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("weight").over(window) - F.col("weight")

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum("weight").alias("weight"))
    offsets = bucket_totals.select(
        *bucket_keys, exclusive_sum(group_cols, "bucket").alias("start")
    )
    prefix_sum = F.col("start") + exclusive_sum(bucket_keys, "place", "id")
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns, prefix_sum.alias("before")
    )


def _assign_by_capacity(
    nodes: DataFrame, capacities: Sequence[float], bucket_bits: int
) -> DataFrame:
    """Assign each node to the shard whose capacity range contains its cumulative-size midpoint."""
    with_offsets = _add_prefix_sum(nodes, [], F.col("size"), bucket_bits)
    midpoint = F.col("before") + F.col("size") / 2
    preceding_ends = F.filter(
        _array_literal(accumulate(capacities[:-1]), "double"),
        lambda end: end <= midpoint,
    )
    return with_offsets.select("id", "size", F.size(preceding_ends).alias("shard"))


def _get_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _water_fill_capacities(loads: Sequence[int], amount: int) -> list[float]:
    """Split ``amount`` across shards so that the smallest ``loads`` rise to the same level."""
    level = min(
        (amount + total) / count
        for count, total in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0.0) for load in loads]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, has_capacity: Sequence[bool], sweep: int
) -> DataFrame:
    """Return the nodes that have ``gain`` more neighbours in a ``target`` shard than in their own.

    Moves are batched by ``lot`` within each shard pair, and lower-numbered batches have the highest
    gains. Ties between targets favour shards with spare capacity and are then broken
    pseudo-randomly, so that moves don't concentrate on a single shard.
    """
    neighbour_shards = skew_lookup_join(
        edges,
        assignments.select("id", "shard").toDF("neighbour", "target"),
        ["neighbour"],
    )
    target_has_capacity = _array_literal(has_capacity, "boolean")[F.col("target")]
    tiebreaker = F.xxhash64("id", "target", F.lit(sweep))
    candidate = F.struct(
        "count",
        F.struct(target_has_capacity, tiebreaker.alias("luck"), "id").alias("priority"),
        "target",
    )
    neighbour_counts = neighbour_shards.dropna().groupBy("id", "target").count()
    candidates = neighbour_counts.groupBy("id").agg(
        F.collect_list(candidate).alias("options")
    )

    best = F.array_max("options")
    current = F.get(
        F.filter("options", lambda option: option["target"] == F.col("shard")), 0
    )
    gain = best["count"] - F.coalesce(current["count"], F.lit(0))
    hash_bucket = F.pmod(best["priority"]["luck"], _LOTS_PER_GAIN)
    gain_level = F.greatest(_GAIN_LEVELS - 1 - F.floor(F.log2(gain)), F.lit(0))
    buckets_per_batch = -(
        -_GAIN_LEVELS * _LOTS_PER_GAIN * len(has_capacity) ** 2 // _MAX_MOVE_GROUPS
    )
    batch_id = F.floor((gain_level * _LOTS_PER_GAIN + hash_bucket) / buckets_per_batch)
    move_cols = {
        "target": best["target"],
        "priority": best["priority"],
        "gain": gain,
        "lot": batch_id,
    }
    proposals = assignments.join(candidates, "id").withColumns(move_cols)
    return proposals.filter(F.col("gain") > 0).drop("options")


def _select_independent_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a move if a neighbour's move has higher priority, so the two can't just swap shards."""
    priorities = proposals.select("id", "priority")
    conflicts = skew_lookup_join(
        skew_lookup_join(edges, priorities, ["id"]),
        priorities.toDF("neighbour", "rival"),
        ["neighbour"],
    )
    rejected_ids = (
        conflicts.filter(F.col("rival") > F.col("priority")).select("id").distinct()
    )
    return proposals.join(rejected_ids, "id", "left_anti").drop("priority")


def _compute_move_quotas(
    moves: DataFrame, loads: Sequence[int], min_load: float, max_load: float
) -> tuple[list[int], list[int], int]:
    """Accept all move batches, then reject low-gain ones until no shard is pushed out of bounds.

    Moves that offset each other are accepted even between full shards.

    Returns:
        The first rejected batch number (``lot``) for each shard pair, the new shard loads, and the
        reduction in edge cut from the accepted moves.
    """
    sums = [F.sum(name).alias(name) for name in ("size", "gain")]
    batches = sorted(moves.groupBy("lot", "shard", "target").agg(*sums).collect())
    num_shards, new_loads = len(loads), list(loads)
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    quotas = [_GAIN_LEVELS * _LOTS_PER_GAIN] * num_shards**2

    def transfer_load(batch: Row, amount: int) -> None:
        new_loads[batch.shard] -= amount
        new_loads[batch.target] += amount

    def is_accepted(batch: Row) -> bool:
        return batch.lot < quotas[batch.shard * num_shards + batch.target]

    for batch in batches:
        transfer_load(batch, batch.size)
        incoming[batch.target].append(batch)
        outgoing[batch.shard].append(batch)
    pending_shards = list(range(num_shards))
    while pending_shards:
        shard = pending_shards.pop()
        while (
            not min(min_load, loads[shard])
            <= new_loads[shard]
            <= max(max_load, loads[shard])
        ):
            batch = (incoming if new_loads[shard] > loads[shard] else outgoing)[
                shard
            ].pop()
            if is_accepted(batch):
                quotas[batch.shard * num_shards + batch.target] = batch.lot
                transfer_load(batch, -batch.size)
                pending_shards += [batch.shard, batch.target]
    return quotas, new_loads, sum(batch.gain for batch in batches if is_accepted(batch))


def _apply_moves(
    assignments: DataFrame, moves: DataFrame, quotas: Sequence[int], num_shards: int
) -> DataFrame:
    quota = _array_literal(quotas, "int")[F.col("shard") * num_shards + F.col("target")]
    with_targets = assignments.join(
        moves.filter(F.col("lot") < quota).select("id", "target"), "id", "left"
    )
    return with_targets.select(
        "id", "size", F.coalesce("target", "shard").alias("shard")
    )
