"""Find all pairs of names within an edit distance of two, without a cross join.

Each name is split into five segments. Two edits affect at most two of them, so the other three
appear unchanged, at known offsets, in any matching name. Those three form the blocking key, and
only names in the same block are compared. This extends the pigeonhole argument of Li et al.,
"Pass-Join" (2011), from one unchanged segment to all of them.

Names that share the three segments match only if their remainders do. Hot blocks are therefore
split recursively on the remainder until they are small enough to join. No pair is ever missed.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.algorithms.skew import skew_lookup_join, spread
from tallyhouse.runtime.scratch import checkpoint

MAX_EDITS = 2
_NUM_SEGMENTS = 5
_HOT_BLOCK_THRESHOLD = 200

# A blocking rule excludes segments i and j. In the query, segment i may be longer by `shift`
# characters and both together by `growth`. Adjacent segments have nothing between them to shift.
_OFFSETS = range(-MAX_EDITS, MAX_EDITS + 1)
_TARGET_BLOCKING_RULES = [
    (i, j, 0, 0) for i, j in combinations(range(_NUM_SEGMENTS), 2)
]
_QUERY_BLOCKING_RULES = [
    (i, j, shift, growth)
    for i, j in combinations(range(_NUM_SEGMENTS), 2)
    for growth in _OFFSETS
    for shift in ([0] if j == i + 1 else _OFFSETS)
    if abs(shift) + abs(growth - shift) <= MAX_EDITS
]


def fuzzy_match_names(
    queries: DataFrame,
    targets: DataFrame,
    hot_block_threshold: int = _HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Match each ``query`` to every ``target`` within a Levenshtein ``distance`` of two.

    The input columns ``query`` and ``target`` must contain distinct, non-null strings.
    """
    initial_block = F.lit(0).cast("bigint").alias("block")
    queries = spread(queries, "query").select(
        "query", F.col("query").alias("rest"), initial_block
    )
    targets = spread(targets, "target").select(
        "target", F.col("target").alias("rest"), initial_block
    )
    matches = []
    while True:
        queries = _add_blocking_keys(queries, _QUERY_BLOCKING_RULES)
        targets = _add_blocking_keys(targets, _TARGET_BLOCKING_RULES)
        block_sizes = (
            targets.filter(F.length("rest") > MAX_EDITS).groupBy("block").count()
        )
        hot_blocks = checkpoint(
            block_sizes.filter(F.col("count") > hot_block_threshold).select("block")
        )
        if hot_blocks.isEmpty():
            matches.append(_match_within_blocks(queries, targets))
            return union_by_name(matches).distinct()
        matches.append(
            _match_within_blocks(
                queries, skew_lookup_join(targets, hot_blocks, ["block"], "left_anti")
            )
        )
        queries = checkpoint(
            skew_lookup_join(queries, hot_blocks, ["block"], "left_semi").distinct()
        )
        targets = checkpoint(
            skew_lookup_join(targets, hot_blocks, ["block"], "left_semi")
        )


def _add_blocking_keys(
    names: DataFrame, rules: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit one row per name and rule, with the key in ``block`` and the remainder in ``rest``."""
    rules_sql = ", ".join(f"struct{rule}" for rule in rules)
    exploded = names.select(
        "*", F.expr(f"inline(array({rules_sql}))").alias("i", "j", "shift", "growth")
    )
    i, j, shift, growth = map(F.col, ("i", "j", "shift", "growth"))
    target_length = F.length("rest") - growth

    def segment_start(segment: Column) -> Column:
        return (target_length * segment / _NUM_SEGMENTS).cast("int")

    bounds = [
        F.lit(0),
        segment_start(i),
        segment_start(i + 1) + shift,
        segment_start(j) + shift,
        segment_start(j + 1) + growth,
        F.length("rest"),
    ]
    prefix, segment_i, middle, segment_j, suffix = (
        F.col("rest").substr(start + 1, end - start) for start, end in pairwise(bounds)
    )
    blocking_key = F.xxhash64("block", target_length, i, j, prefix, middle, suffix)
    return exploded.withColumns(
        {"block": blocking_key, "rest": F.concat(segment_i, segment_j)}
    ).select(*names.columns)


def _match_within_blocks(queries: DataFrame, targets: DataFrame) -> DataFrame:
    # Spark's size estimates ignore the fan-out from blocking, so neither side is safe to broadcast.
    pairs = queries.drop("rest").join(targets.drop("rest").hint("merge"), "block")
    distance = F.levenshtein("query", "target", MAX_EDITS).alias("distance")
    return pairs.select("query", "target", distance).filter(F.col("distance") >= 0)
