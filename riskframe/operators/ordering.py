"""Exact ranks, running totals and order statistics that never sort a whole group in one task.

A window partitioned only by model or feature would send all of its rows to a single task. Instead, rows are range
partitioned, each partition (`_slice`) is processed independently, and only per-partition totals are combined. Spark
samples the range boundaries, so the result is checkpointed: later steps and retries must see the same partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.frames import aggregate, materialize_lookup, partition_by_clause
from riskframe.functions.sql_text import double
from riskframe.session import materialize, get_shuffle_partitions

MAX_BRACKET_ROWS = 100_000
_GRID_STEPS = 256
_GRID_SKETCH = "percentile_approx(key, array({}), {})".format(
    ", ".join(double(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1)),
    8 * _GRID_STEPS,
)
_SMALLEST_KEY, _LARGEST_KEY = -(2**63), 2**63 - 1


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers in one shuffle. Return the numbered DataFrame and its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {2**33} AS _place",
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_number_expr = (
        f"array({', '.join(map(str, offsets))})[_slice] + _place AS {output_col}"
    )
    return partitioned_df.selectExpr("*", row_number_expr).drop(
        "_slice", "_place"
    ), sum(partition_sizes.values())


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums per `by` group, ordered by `order_by`, which must be unique within a group.

    Adds `<name>_so_far` (including the current row) and `<name>_total` for each of `sum_cols`, and `<name>_next`, the
    value in the following row, for each of `look_ahead`. These input columns must not contain nulls.
    """
    ranged_df = df.repartitionByRange(
        *by, *map(F.desc if descending else F.asc, order_by)
    )
    partitioned_df = materialize(
        ranged_df.selectExpr("*", "spark_partition_id() AS _slice")
    )
    offsets_df = _compute_partition_offsets(
        partitioned_df, by, order_by, sum_cols, descending, look_ahead
    )

    sort_order = ", ".join(
        f"{name} {'DESC' if descending else 'ASC'}" for name in order_by
    )
    window_spec = f"{partition_by_clause([*by, '_slice'])} ORDER BY {sort_order}"
    # Hash partitioning would assign several range partitions to some tasks and none to others.
    local_sums_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    ).selectExpr(
        "*",
        _part(by),
        *(
            f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _local_{name}"
            for name in sum_cols
        ),
        *(f"lead({name}) OVER ({window_spec}) AS _next_{name}" for name in look_ahead),
    )
    return local_sums_df.join(
        materialize_lookup(offsets_df, "octet_length(string(_part)) + 256"), "_part"
    ).selectExpr(
        *df.columns,
        *(f"_before_{name} + _local_{name} AS {name}_so_far" for name in sum_cols),
        *(f"{name}_total" for name in sum_cols),
        *(
            f"coalesce(_next_{name}, _after_{name}) AS {name}_next"
            for name in look_ahead
        ),
    )


def _part(by: Sequence[str]) -> str:
    """Return SQL for the (group, partition) join key. Struct comparison is null-safe, so null groups also match."""
    return f"struct({', '.join([*by, '_slice'])}) AS _part"


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool,
    look_ahead: Sequence[str],
) -> DataFrame:
    """For each `_part`, compute its group's preceding sums, its group's totals and the next partition's first values."""
    first_value_fn = "max_by" if descending else "min_by"
    sort_key = f"({', '.join(order_by)})"
    partition_stats_df = aggregate(
        partitioned_df,
        [*by, "_slice"],
        **{f"_sum_{name}": f"sum({name})" for name in sum_cols},
        **{
            f"_first_{name}": f"{first_value_fn}({name}, {sort_key})"
            for name in look_ahead
        },
    )
    # This window sees one row per range partition. Without group columns, they intentionally share a single window.
    window_spec = f"{partition_by_clause(by or ['_slice >= 0'])} ORDER BY _slice"
    frame_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return partition_stats_df.selectExpr(
        _part(by),
        *(
            f"coalesce(sum(_sum_{name}) OVER ({frame_prefix} 1 PRECEDING), 0) AS _before_{name}"
            for name in sum_cols
        ),
        *(
            f"sum(_sum_{name}) OVER ({frame_prefix} UNBOUNDED FOLLOWING) AS {name}_total"
            for name in sum_cols
        ),
        *(
            f"lead(_first_{name}) OVER ({window_spec}) AS _after_{name}"
            for name in look_ahead
        ),
    )


@dataclass
class _RankSearch:
    """Search state for the key at one rank. The key lies in [low, high], a bracket of at most `size` rows."""

    group: int
    rank: int
    size: int
    low: int = _SMALLEST_KEY
    high: int = _LARGEST_KEY
    key: int | None = None

    def narrow(self, n_below: int, n_inside: int, grid: Sequence[int]) -> None:
        """Narrow the bracket to three grid steps around the rank, padded by one ULP as the sketch stores doubles."""
        step = (self.rank - n_below - 1) * _GRID_STEPS // n_inside
        if step - 1 > 0:
            self.low = max(self.low, grid[step - 1] - int(math.ulp(grid[step - 1])))
        if step + 2 < _GRID_STEPS:
            self.high = min(self.high, grid[step + 2] + int(math.ulp(grid[step + 2])))
        self.size = 4 * n_inside // _GRID_STEPS + 4


def find_keys_at_ranks(
    df: DataFrame,
    key_expr: str,
    ranks_fn: Callable[[int], Sequence[int]],
    group: str = "0",
    max_bracket_rows: int = MAX_BRACKET_ROWS,
) -> dict[int, list[int | None]]:
    """Find the exact k-th smallest values of a unique bigint expression, without sorting or shuffling the rows.

    `group` is a low-cardinality integer expression, such as a label, and `ranks_fn` maps a group's size to the
    requested 1-based ranks; rank 0 yields None. A quantile sketch brackets each rank, each additional scan shrinks
    the bracket by a factor of about 80, and a bracket of at most `max_bracket_rows` is sorted.
    """
    keys_df = df.selectExpr(f"bigint({group}) AS grp", f"{key_expr} AS key")
    searches_by_group: dict[int, list[_RankSearch]] = {}
    for group_id, size, grid in aggregate(
        keys_df, ["grp"], size="count(*)", grid=_GRID_SKETCH
    ).collect():
        searches_by_group[group_id] = [
            _RankSearch(group_id, rank, size) for rank in ranks_fn(size)
        ]
        if size > 2 * _GRID_STEPS:
            for search in searches_by_group[group_id]:
                search.narrow(0, size, grid)

    max_sort_rows = max(max_bracket_rows, 4 * _GRID_STEPS)
    while pending := [
        s
        for searches in searches_by_group.values()
        for s in searches
        if s.rank > 0 and s.key is None
    ]:
        stats_exprs = [
            _bracket_stats_sql(search, sort=search.size <= max_sort_rows)
            for search in pending
        ]
        for search, result in zip(
            pending, keys_df.selectExpr(*stats_exprs).collect()[0]
        ):
            if search.size <= max_sort_rows:
                search.key = result
            elif result.n_inside > 16 * search.size:
                raise ValueError(f"{key_expr} must be unique")
            else:
                search.narrow(*result)
    return {
        group_id: [search.key for search in searches]
        for group_id, searches in searches_by_group.items()
    }


def _bracket_stats_sql(search: _RankSearch, sort: bool) -> str:
    bracket_filter = f"FILTER (WHERE grp = {search.group} AND key BETWEEN {search.low} AND {search.high})"
    n_below = f"count_if(grp = {search.group} AND key < {search.low})"
    if sort:
        return f"element_at(sort_array(collect_list(key) {bracket_filter}), int({search.rank} - {n_below}))"
    return f"struct({n_below} AS n_below, count(*) {bracket_filter} AS n_inside, {_GRID_SKETCH} {bracket_filter} AS grid)"
