"""Read and write model bundles, either as rows of the shared model tables or in a dedicated directory.

A bundle directory holds two tables: `nodes` (all tree nodes) and `manifest` (feature order, calibrations and
threshold). The manifest is written last and references its nodes version, so readers never see a partial bundle.
Every saved bundle is retained under its name, which is the run id. The bundle with the latest manifest is active.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.frames import collect_bounded, create_local_df, create_single_row_df
from riskframe.functions.sql_text import string_literal_list
from riskframe.model.bundle import (
    MAX_KNOTS,
    MAX_NODES,
    Bundle,
    Calibration,
    EnsembleMember,
)
from riskframe.model.forest import LEAF, NODE_DTYPE, Forest
from riskframe.session import run_concurrently
from riskframe.sources import files, tables

_NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, left_no bigint, right_no bigint, split_feature string, split_value double, "
    "missing_left boolean, leaf_value double, cover bigint"
)
_KNOTS_SCHEMA = "knot_scores array<double>, knot_probabilities array<double>"
_MODEL_SCHEMA = f"model_name string, feature_names array<string>, base_margin double, {_KNOTS_SCHEMA}, threshold double"
_MANIFEST_SCHEMA = (
    "model_name string, feature_names array<string>, threshold double, base_margins array<double>, "
    f"members array<struct<forest_no bigint, {_KNOTS_SCHEMA}>>, nodes_version string, n_nodes bigint, "
    "baseline_version string"
)


class BundleError(ValueError):
    """Raised when a bundle is missing, incomplete or inconsistent."""


def _build_forest(
    nodes: pa.Table, feature_names: Sequence[str], base_margin: float
) -> Forest:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.schema.names}
    is_split = columns["left_no"] != LEAF
    feature_indices = (
        pc.index_in(nodes["split_feature"], pa.array(feature_names, pa.string()))
        .fill_null(LEAF)
        .to_numpy()
    )
    if (feature_indices[is_split] == LEAF).any():
        raise BundleError("A tree splits on a feature that its bundle does not list")

    node_array = np.zeros(len(nodes), NODE_DTYPE)
    node_array["feature"] = feature_indices
    for name in ("tree_no", "split_value", "missing_left", "leaf_value", "cover"):
        node_array[name] = columns[name]
    node_keys = (columns["tree_no"] << 32) + columns["node_no"]
    for side in ("left", "right"):
        child_keys = (columns["tree_no"] << 32) + columns[f"{side}_no"]
        if not np.isin(child_keys[is_split], node_keys).all():
            raise BundleError("A tree lacks one of its nodes")
        node_array[side] = np.where(
            is_split, np.searchsorted(node_keys, child_keys), LEAF
        )
    return Forest(base_margin, node_array)


def _forest_to_node_table(forest: Forest, feature_names: Sequence[str]) -> pa.Table:
    nodes = forest.nodes
    is_leaf = forest.nodes["left"] == LEAF
    root_offsets = np.repeat(forest.roots, np.diff(forest.roots, append=len(nodes)))
    return pa.table(
        {
            "tree_no": nodes["tree_no"].astype(np.int64),
            "node_no": np.arange(len(nodes)) - root_offsets,
            **{
                f"{side}_no": np.where(is_leaf, LEAF, nodes[side] - root_offsets)
                for side in ("left", "right")
            },
            "split_feature": pa.array(["", *feature_names]).take(
                np.where(is_leaf, 0, nodes["feature"] + 1)
            ),
            **{
                name: nodes[name].copy()
                for name in ("split_value", "missing_left", "leaf_value", "cover")
            },
        }
    )


def _build_calibration(row: dict) -> Calibration:
    scores = row["knot_scores"]
    probabilities = row["knot_probabilities"]
    if not 0 < len(scores) == len(probabilities) <= MAX_KNOTS:
        raise BundleError(
            f"A calibration needs 1 to {MAX_KNOTS:,} scores and as many probabilities"
        )
    return Calibration(np.array(scores), np.array(probabilities))


def read_model_tables(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read the shared `model_bundles` and `model_nodes` tables."""
    schemas = {
        "model_bundles": _MODEL_SCHEMA,
        "model_nodes": f"model_name string, {_NODE_SCHEMA}",
    }
    models_df, nodes_df = (
        spark.read.schema(schema).parquet(
            tables.get_latest_folder(spark, tables.table_path(location, name))
        )
        for name, schema in schemas.items()
    )
    return models_df, nodes_df


def bundle_to_model_tables(
    spark: SparkSession, bundle: Bundle, member_index: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Convert one ensemble member of a bundle to DataFrames with the same schemas as `read_model_tables`."""
    forest = bundle.members[member_index].forest
    calibration = bundle.members[member_index].calibration
    knots = calibration.scores, calibration.probabilities
    model_row = (
        bundle.name,
        bundle.feature_names,
        forest.base_margin,
        *knots,
        bundle.threshold,
    )
    nodes = _forest_to_node_table(forest, bundle.feature_names)
    named_nodes = nodes.add_column(0, "model_name", pa.repeat(bundle.name, len(nodes)))
    return create_local_df(spark, [model_row], _MODEL_SCHEMA), spark.createDataFrame(
        named_nodes
    )


def _collect_models(models_df: DataFrame) -> pa.Table:
    """Collect any number of `model_bundles` rows, raising if their arrays are too large in total to send to every task."""
    n_entries = (
        models_df.selectExpr("sum(size(feature_names) + size(knot_scores))").first()[0]
        or 0
    )
    if n_entries > 4 * MAX_KNOTS:
        raise BundleError(
            f"The bundles have {n_entries:,} features and knots together; read fewer at a time"
        )
    return models_df.toArrow()


def read_bundle_settings(spark: SparkSession, location: str, name: str) -> Row:
    """Read a bundle's `feature_names` and `threshold` from the shared model tables without loading its trees."""
    models_df = tables.read_table(spark, location, "model_bundles")
    settings = (
        models_df.filter(models_df.model_name == name)
        .select("feature_names", "threshold")
        .first()
    )
    if settings is None:
        raise BundleError(f"No bundle named {name} in {location}")
    return settings


def read_bundles(
    spark: SparkSession, location: str, names: Sequence[str] | None = None
) -> list[Bundle]:
    """Read the named bundles from the shared model tables in the given order, or all bundles sorted by name."""
    predicate = (
        "true" if names is None else f"model_name IN ({string_literal_list(names)})"
    )
    models_df, nodes_df = read_model_tables(spark, location)
    models, nodes = run_concurrently(
        spark,
        lambda: _collect_models(models_df.filter(predicate)),
        lambda: collect_bounded(nodes_df.filter(predicate), MAX_NODES, "model_nodes"),
    )
    bundles_by_name = {}
    for row in models.to_pylist():
        name, feature_names = row["model_name"], tuple(row["feature_names"])
        forest = _build_forest(
            nodes.filter(pc.equal(nodes["model_name"], name)),
            feature_names,
            row["base_margin"],
        )
        bundles_by_name[name] = Bundle(
            name,
            feature_names,
            (EnsembleMember(forest, _build_calibration(row)),),
            forest,
            row["threshold"],
        )
    if missing := set(names or ()) - set(bundles_by_name):
        raise BundleError(f"No bundle named {', '.join(sorted(missing))} in {location}")
    return [bundles_by_name[name] for name in names or sorted(bundles_by_name)]


def read_bundle(spark: SparkSession, location: str, name: str) -> Bundle:
    return read_bundles(spark, location, [name])[0]


def save_bundle(
    spark: SparkSession,
    bundle: Bundle,
    folder: str,
    baseline_version: str | None = None,
) -> None:
    """Save a bundle and atomically make it the active bundle in `folder`. Forest 0 is the explainer."""
    forests = list(
        dict.fromkeys([bundle.explainer, *(member.forest for member in bundle.members)])
    )
    nodes = pa.concat_tables(
        _forest_to_node_table(forest, bundle.feature_names).add_column(
            0, "forest_no", pa.repeat(forest_no, len(forest.nodes))
        )
        for forest_no, forest in enumerate(forests)
    )
    nodes_folder = tables.write_version(
        spark.createDataFrame(nodes.combine_chunks()), f"{folder}/nodes"
    )
    manifest_df = create_single_row_df(
        spark,
        _MANIFEST_SCHEMA,
        model_name=bundle.name,
        feature_names=bundle.feature_names,
        threshold=bundle.threshold,
        base_margins=[forest.base_margin for forest in forests],
        members=[
            (forests.index(m.forest), m.calibration.scores, m.calibration.probabilities)
            for m in bundle.members
        ],
        nodes_version=nodes_folder.rsplit("/", 1)[1],
        n_nodes=len(nodes),
        baseline_version=baseline_version,
    )
    tables.write_version(manifest_df, f"{folder}/manifest")


def activate_bundle(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Activate a saved bundle by writing its manifest as the latest version."""
    tables.write_version(
        create_single_row_df(spark, _MANIFEST_SCHEMA, **manifest), f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str, run_id: str | None = None) -> dict:
    """Read the name, feature order, calibrations and threshold of the active bundle or `run_id`, without its trees."""
    version_paths = list(tables.list_versions(spark, f"{folder}/manifest").values())
    manifests_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        *(version_paths[-1:] if run_id is None else version_paths)
    )
    if run_id is not None:
        manifests_df = manifests_df.filter(manifests_df.model_name == run_id).orderBy(
            F.desc("_metadata.file_path")
        )
    if manifest := manifests_df.first():
        return manifest.asDict(recursive=True)
    if run_id is not None:
        raise BundleError(f"No run with the id {run_id} is stored in {folder}")
    raise BundleError(
        f"The bundle in {folder} lacks its manifest (feature order, calibration and threshold)"
    )


def load_bundle(spark: SparkSession, folder: str, run_id: str | None = None) -> Bundle:
    """Load the active bundle or the bundle for `run_id`. Raise a `BundleError` naming any missing component."""
    manifest = read_manifest(spark, folder, run_id)
    nodes_folder = f"{folder}/nodes/{manifest['nodes_version']}"
    if not files.exists(spark, nodes_folder):
        raise BundleError(f"The bundle in {folder} lacks its trees")
    nodes_df = spark.read.schema(f"forest_no bigint, {_NODE_SCHEMA}").parquet(
        nodes_folder
    )
    nodes = collect_bounded(nodes_df, MAX_NODES, nodes_folder)
    if len(nodes) != manifest["n_nodes"]:
        raise BundleError(
            f"The bundle in {folder} has {len(nodes)} of the {manifest['n_nodes']} nodes of its trees"
        )

    feature_names = tuple(manifest["feature_names"])
    forests = [
        _build_forest(
            nodes.filter(pc.equal(nodes["forest_no"], forest_no)),
            feature_names,
            base_margin,
        )
        for forest_no, base_margin in enumerate(manifest["base_margins"])
    ]
    members = tuple(
        EnsembleMember(forests[member["forest_no"]], _build_calibration(member))
        for member in manifest["members"]
    )
    return Bundle(
        manifest["model_name"],
        feature_names,
        members,
        forests[0],
        manifest["threshold"],
    )
