from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from riskframe.operators import splits
from riskframe.queries import features as feature_queries
from riskframe.queries import splits as queries


def labels(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id * 3 - 10 AS sk_id_curr", "bigint(id % 4 = 0) AS target"
    )


def is_count_within_tolerance(
    count: int, n_rows: int, expected_fraction: float
) -> bool:
    return abs(count - expected_fraction * n_rows) <= 2 * math.sqrt(n_rows) + 1


@pytest.mark.parametrize(
    ("n_rows", "n_train"), [(0, 0), (1, 0), (4, 3), (5, 4), (1001, 800)]
)
@pytest.mark.parametrize("make_split", [splits.ordered_split, splits.random_split])
def test_split_sizes_are_exact(spark, make_split, n_rows, n_train):
    labels_df = labels(spark, n_rows)
    split = make_split(labels_df)
    assert (split.train(labels_df).count(), split.holdout(labels_df).count()) == (
        n_train,
        n_rows - n_train,
    )


def test_sampling_depends_on_ids_and_seed_but_not_partitioning(spark):
    labels_df = labels(spark, 900)
    repartitioned_df = labels_df.repartition(5).sortWithinPartitions("target")
    for sample_fn in (splits.random_split, splits.shuffled_folds, splits.sample_ids):
        assert (
            sample_fn(labels_df)
            == sample_fn(repartitioned_df)
            != sample_fn(labels_df, seed=1)
        )


def test_random_split_is_independent_of_id_order_and_label(spark, medium_dir):
    rows = sorted(queries.random_split(spark, medium_dir).collect())
    is_holdout = np.array([row.split_name == "holdout" for row in rows])
    target = np.array([row.target for row in rows])
    assert is_holdout.sum() == math.ceil(len(rows) / 5)
    for subset in [
        *np.array_split(is_holdout, 10),
        is_holdout[target == 0],
        is_holdout[target == 1],
    ]:
        assert is_count_within_tolerance(subset.sum(), len(subset), 0.2)


def test_folds_are_stratified_and_shuffled(spark, medium_dir):
    rows = sorted(queries.stratified_folds(spark, medium_dir).collect())
    train_rows = (
        queries.ordered_split(spark, medium_dir)
        .filter("split_name = 'train'")
        .collect()
    )
    assert [row.sk_id_curr for row in rows] == sorted(
        row.sk_id_curr for row in train_rows
    )
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in rows if row.target == label)
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    for decile in np.array_split([row.fold for row in rows], 10):
        assert all(
            is_count_within_tolerance(count, len(decile), 0.2)
            for count in np.bincount(decile, minlength=5)
        )


def test_explanation_sample_is_drawn_uniformly_from_holdout(spark, medium_dir):
    sample = sorted(queries.explanation_sample(spark, medium_dir).collect())
    vectors_by_id = {
        row.sk_id_curr: row.features
        for row in feature_queries.feature_matrix(spark, medium_dir).collect()
    }
    holdout_ids = sorted(vectors_by_id)[len(vectors_by_id) * 4 // 5 :]
    sampled_ids = {row.sk_id_curr for row in sample}
    assert [row.sample_no for row in sample] == list(range(1, 501))
    assert len(sampled_ids) == 500 and sampled_ids <= set(holdout_ids)
    assert 190 <= len(sampled_ids & set(holdout_ids[: len(holdout_ids) // 2])) <= 310
    assert all(
        row.features == pytest.approx(vectors_by_id[row.sk_id_curr]) for row in sample
    )


def test_sample_of_small_table_returns_all_rows(spark):
    labels_df = labels(spark, 7)
    assert splits.take_sample(labels_df, splits.sample_ids(labels_df)).count() == 7


def test_class_weight_is_null_without_positive_labels(spark):
    assert splits.class_balance(labels(spark, 8)).first() == (6, 2, 0.25, 3.0)
    assert splits.class_balance(labels(spark, 8).filter("target = 0")).first() == (
        6,
        0,
        0.0,
        None,
    )
