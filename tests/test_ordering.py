from __future__ import annotations

import random

import pytest

from riskframe.frames import create_local_df
from riskframe.operators import ordering
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive(spark):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    numbered_df, count = ordering.assign_row_numbers(
        create_local_df(spark, zip(keys), "key bigint"), ["key"], "n", start=2**40
    )
    assert count == 500
    assert_same_rows(
        numbered_df, [(key, n) for n, key in enumerate(sorted(keys), start=2**40)]
    )


@pytest.mark.parametrize(("descending", "broadcast_limit"), [(False, 10**6), (True, 0)])
def test_running_totals_accumulate_across_partitions(
    spark, monkeypatch, descending, broadcast_limit
):
    monkeypatch.setattr("riskframe.frames.BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), key, rng.randrange(-5, 9))
        for key in range(400)
    ]
    rows.append(("single", 0, 3))
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: row[1],
            reverse=descending,
        )
        values = [row[2] for row in group_rows]
        for i, (row, next_value) in enumerate(zip(group_rows, [*values[1:], None])):
            expected.append((*row, sum(values[: i + 1]), sum(values), next_value))

    df = create_local_df(spark, rows, "g string, key bigint, v bigint")
    assert_same_rows(
        ordering.running_totals(df, ["g"], ["key"], ["v"], descending, ["v"]), expected
    )


@pytest.mark.parametrize(
    "key", ["xxhash64(id)", "9223372036854775807L - id", "id * id * id"]
)
def test_find_keys_at_ranks_is_exact_after_narrowing_search_range(spark, key):
    df = spark.range(200_000).selectExpr(f"{key} AS k", "int(id % 50 = 0) AS g")
    actual = ordering.find_keys_at_ranks(
        df, "k", lambda size: [0, 1, size // 3, size], "g", max_bracket_rows=10
    )
    for group in (0, 1):
        keys = sorted(df.filter(f"g = {group}").toArrow()["k"].to_pylist())
        assert actual[group] == [None, keys[0], keys[len(keys) // 3 - 1], keys[-1]]


def test_find_keys_at_ranks_rejects_heavily_duplicated_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        ordering.find_keys_at_ranks(
            spark.range(200_000),
            "id % 2",
            lambda size: [size // 4],
            max_bracket_rows=10,
        )
