from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskframe import session
from riskframe.frames import collect_bounded, create_local_df
from riskframe.model.bundle import Calibration, EnsembleMember
from riskframe.sources import bundles, tables


@pytest.fixture(scope="module")
def saved(spark, odd_dir, tmp_path_factory):
    """Save a bundle of two ensemble members with separate forests, and return the bundle and its directory."""
    bundle = bundles.read_bundle(spark, odd_dir, "retired")
    extra_member = EnsembleMember(
        replace(bundle.explainer, base_margin=1 / 3), Calibration.identity()
    )
    bundle = replace(bundle, members=(extra_member, *bundle.members))
    bundle_dir = tmp_path_factory.mktemp("bundle")
    bundles.save_bundle(spark, bundle, str(bundle_dir))
    return bundle, bundle_dir


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.write_version(spark.range(3), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        tables.write_version(
            spark.range(80).selectExpr("IF(id = 79, raise_error('stop'), id) AS id"),
            path,
        )
    assert tables.read_latest(spark, path).count() == 3
    assert (
        tables.store(spark.range(5), path).count()
        == tables.read_latest(spark, path).count()
        == 5
    )


def test_read_latest_raises_without_committed_version(spark, tmp_path):
    Path(tables.write_version(spark.range(3), str(tmp_path)), "_SUCCESS").unlink()
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            tables.read_latest(spark, str(path))


def test_writing_explicit_version_is_idempotent(spark, tmp_path):
    for version in (0, 1, 1):
        tables.write_version(spark.range(2), str(tmp_path), version)
    assert tables.read_appended(spark, str(tmp_path)).count() == 4


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 3)
    expected = {}
    for changes in [{1: "a", 2: "b"}, {2: "c", 3: "d"}, {2: None}, {}, {1: "e"}]:
        tables.upsert(
            create_local_df(spark, changes.items(), "k bigint, v string"),
            str(tmp_path),
            ["k"],
        )
        expected |= changes
        assert sorted(
            tables.read_upserted(spark, str(tmp_path), ["k"]).collect()
        ) == sorted(expected.items())


def test_snapshot_supersedes_all_earlier_changes(spark, tmp_path):
    def make_df(*keys: int):
        return create_local_df(
            spark, [(key, len(keys)) for key in keys], "k bigint, v bigint"
        )

    path = str(tmp_path)
    tables.write_snapshot(make_df(1, 2), path)
    tables.upsert(make_df(3), path, ["k"])
    tables.write_snapshot(make_df(2, 4, 5), path)
    tables.upsert(make_df(5), path, ["k"])
    assert sorted(tables.read_upserted(spark, path, ["k"]).collect()) == [
        (2, 3),
        (4, 3),
        (5, 1),
    ]


def test_bundle_round_trip_preserves_values(spark, saved):
    bundle, bundle_dir = saved
    loaded = bundles.load_bundle(spark, str(bundle_dir))
    assert (loaded.name, loaded.feature_names, loaded.threshold) == (
        "retired",
        bundle.feature_names,
        bundle.threshold,
    )
    assert loaded.explainer is loaded.members[1].forest
    for expected, actual in zip(bundle.members, loaded.members, strict=True):
        assert actual.forest.base_margin == expected.forest.base_margin
        assert np.array_equal(actual.forest.nodes, expected.forest.nodes)
        assert np.array_equal(actual.calibration.scores, expected.calibration.scores)
        assert np.array_equal(
            actual.calibration.probabilities, expected.calibration.probabilities
        )


@pytest.mark.parametrize(
    ("piece", "complaint"),
    [("manifest", "lacks its manifest"), ("nodes", "lacks its trees")],
)
def test_load_bundle_reports_missing_component(
    spark, saved, tmp_path, piece, complaint
):
    shutil.copytree(saved[1], tmp_path / "copy", ignore=shutil.ignore_patterns(piece))
    with pytest.raises(bundles.BundleError, match=complaint):
        bundles.load_bundle(spark, str(tmp_path / "copy"))


def test_read_bundle_reports_unknown_bundle_name(spark, odd_dir):
    with pytest.raises(bundles.BundleError, match="No bundle named future"):
        bundles.read_bundle(spark, odd_dir, "future")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 9 rows"):
        collect_bounded(spark.range(10), 9, "The model")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert session.make_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
