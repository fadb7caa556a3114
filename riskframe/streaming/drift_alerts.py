"""Cumulative drift checks, triggered each time the request log grows by a fixed number of requests.

The stream keeps aggregates per histogram bin (cell) as state between batches, and `operators.drift_checks` derives
exact drift results from them. The log is never rescanned. A score too close to its threshold to decide from the
aggregates is resolved from stored value counts, reading only the ambiguous bins.

In the stream's folder, `grid` pins the baseline. Version n of `alerts` and `report` is the output of batch n, and
version n of `cells` and `values` is its input state, so a replayed batch starts from the same state.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.frames import aggregate, with_sql_columns, create_local_df
from riskframe.functions.sql_text import double, string
from riskframe.operators import drift, drift_cells, drift_checks, requests
from riskframe.operators.drift import DEFAULT_DRIFT_CONFIG, DriftConfig
from riskframe.operators.ordering import assign_row_numbers
from riskframe.plans import monitoring
from riskframe.session import run_concurrently, materialize
from riskframe.sources import cell_values, tables
from riskframe.streaming import runtime

logger = logging.getLogger(__name__)

DEFAULT_CHECK_INTERVAL = 500

_ALERT_SCHEMA = f"n_logged bigint, last_request_id bigint, {monitoring.SUMMARY_SCHEMA}"
_SCALES_SCHEMA = "feature string, ref_mean double, ref_std double"
_CELLS_SCHEMA = (
    "feature string, ref_std double, cell bigint, n_ref bigint, n_cur bigint, ref_sum double, cur_sum double, "
    "low double, high double, n_logged bigint"
)
_IS_SHARED_FEATURE = drift.is_shared_feature_sql(requests.FIELD_NAMES)


@dataclass(frozen=True)
class _HistogramGrid:
    """The histogram bin layout of a stream. Bin aggregates can be merged only while the layout stays the same."""

    baseline_folder: str
    width: float
    scales: list[Row]

    @classmethod
    def of_first_start(
        cls, spark: SparkSession, folder: str, baseline_path: str, width: float
    ) -> _HistogramGrid:
        latest_folder = tables.get_latest_folder(spark, baseline_path)
        scales = drift_cells.compute_baseline_scales(
            monitoring.baseline_values(spark.read.parquet(latest_folder))
        )
        grid = aggregate(
            scales,
            [],
            baseline=string(latest_folder),
            width=double(width),
            scales="collect_list(struct(*))",
        )
        return cls(*tables.store(grid, f"{folder}/grid", 0).first())

    def baseline(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.baseline_folder)

    def place(self, values: DataFrame) -> DataFrame:
        scales = create_local_df(values.sparkSession, self.scales, _SCALES_SCHEMA)
        return drift_cells.assign_bins(values, scales, self.width)


@dataclass(frozen=True)
class DriftMonitor:
    """Runs incremental drift checks on a request log. Every batch of the log must be passed to `add_batch`."""

    folder: str
    grid: _HistogramGrid
    features: list[str]
    every: int
    rules: DriftConfig

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        baseline_path: str,
        every: int,
        rules: DriftConfig,
        cell_width: float,
    ) -> DriftMonitor:
        """Create or resume a monitor. The first run pins the baseline and bin width; use a new folder per model."""
        grid = _HistogramGrid.of_first_start(spark, folder, baseline_path, cell_width)
        baseline = grid.baseline(spark)
        monitor = cls(folder, grid, baseline.columns, every, rules)
        if not all(
            tables.find_version_folder(spark, f"{folder}/{table}", 0)
            for table in ("cells", "values")
        ):
            monitor._add_baseline(baseline)
        return monitor

    def n_logged_before(self, spark: SparkSession, batch_id: int) -> int:
        first_row = self._carried(spark, batch_id).select("n_logged").first()
        return first_row.n_logged if first_row else 0

    def add_batch(
        self, log_df: DataFrame, n_before: int, n_new: int, batch_id: int
    ) -> None:
        """Add `n_new` log entries, with `log_no` starting at `n_before + 1`, and run any checks that are due."""
        spark = log_df.sparkSession
        first_check = n_before // self.every + 1
        last_check = (n_before + n_new) // self.every
        values = self._values(log_df, self.features)

        # Attribute all state from previous batches to the first pending check.
        previous_bins = with_sql_columns(
            self._carried(spark, batch_id), check_no=f"{first_check}L"
        ).drop("n_logged")
        new_bins = drift_cells.aggregate_bins(values, ["check_no"])
        # The merge and the cumulative sums share one shuffle. Bins are pre-aggregated per check, so hot bins don't skew it.
        partitioned = previous_bins.unionByName(new_bins).repartition("feature", "cell")
        observation = Observation()
        shared_features = F.expr(
            f"collect_set(IF({_IS_SHARED_FEATURE}, feature, NULL)) AS shared"
        )
        increments = materialize(partitioned.observe(observation, shared_features))
        tasks = [
            partial(
                self._store_cells,
                drift_cells.merge_bins(increments),
                n_before + n_new,
                batch_id + 1,
            ),
            partial(cell_values.add, values, f"{self.folder}/values", batch_id + 1),
        ]
        if last_check >= first_check:
            # Features that are not yet shared get no drift result, so avoid replicating their bins for each check.
            shared_increments = increments.filter(
                F.col("feature").isin(sorted(observation.get["shared"]))
            )
            tasks.append(
                partial(self._check, shared_increments, log_df, last_check, batch_id)
            )
        run_concurrently(spark, *tasks)

    def _add_baseline(self, baseline: DataFrame) -> None:
        """Write the initial state. Values are counted first, so each distinct value is binned only once."""
        values = drift.tag_baseline(monitoring.baseline_values(baseline))
        counts = aggregate(values, ["feature", "feature_value"], n_ref="sum(n_ref)")
        binned = materialize(self.grid.place(with_sql_columns(counts, n_cur="0L")))
        run_concurrently(
            baseline.sparkSession,
            partial(self._store_cells, drift_cells.aggregate_bins(binned), 0, 0),
            partial(cell_values.write, binned, f"{self.folder}/values", 0),
        )

    def _values(self, log_df: DataFrame, features: list[str]) -> DataFrame:
        with_check_no = with_sql_columns(
            log_df, check_no=f"(log_no - 1) DIV {self.every} + 1"
        )
        return self.grid.place(
            drift.tag_current(
                monitoring.extract_logged_values(with_check_no, features, ["check_no"])
            )
        )

    def _carried(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(_CELLS_SCHEMA).parquet(
            tables.find_version_folder(spark, f"{self.folder}/cells", batch_id)
        )

    def _store_cells(self, bins: DataFrame, n_logged: int, next_batch_id: int) -> None:
        tables.write_version(
            with_sql_columns(bins, n_logged=f"{n_logged}L"),
            f"{self.folder}/cells",
            next_batch_id,
        )

    def _check(
        self, increments: DataFrame, log_df: DataFrame, last_check: int, batch_id: int
    ):
        def read_values(bins: DataFrame) -> DataFrame:
            previous = with_sql_columns(
                cell_values.read(bins, f"{self.folder}/values", batch_id), check_no="0L"
            )
            values = self._values(
                log_df, sorted({row.feature for row in bins.collect()})
            )
            return previous.unionByName(values.select(previous.columns))

        bins = drift_checks.cells_at_checks(increments, last_check)
        results = drift_checks.evaluate_drift_checks(
            bins, read_values, self.rules
        ).filter(_IS_SHARED_FEATURE)
        triggers = log_df.filter(
            f"log_no % {self.every} = 0 AND log_no >= {self.rules.min_logged}"
        ).selectExpr(
            f"log_no DIV {self.every} AS check_no",
            "log_no AS n_logged",
            "request_id AS last_request_id",
        )
        summaries = triggers.join(
            drift.summarize_drift(results, ["check_no"], self.rules), "check_no"
        ).drop("check_no")
        alerts, _ = run_concurrently(
            log_df.sparkSession,
            partial(tables.store, summaries, f"{self.folder}/alerts", batch_id),
            partial(
                tables.write_version,
                results.filter(f"check_no = {last_check}"),
                f"{self.folder}/report",
                batch_id,
            ),
        )
        n_retrain, last_log_no = (
            alerts.filter("should_retrain")
            .selectExpr("count(*)", "max(n_logged)")
            .collect()[0]
        )
        if n_retrain:
            logger.warning(
                "Retraining is advised by %d new drift checks, the last at %d requests",
                n_retrain,
                last_log_no,
            )


def start_drift_alerts(
    stream: DataFrame,
    baseline_path: str,
    folder: str,
    every: int = DEFAULT_CHECK_INTERVAL,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
    cell_width: float = drift_checks.CELL_WIDTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Log accepted requests, numbered by batch and id, and write a drift result at each multiple of `every`.

    This job only monitors. `streaming.service` also scores the requests and monitors its own prediction log.
    """
    spark = stream.sparkSession
    monitor = DriftMonitor.open(spark, folder, baseline_path, every, rules, cell_width)

    def log_and_check(accepted: DataFrame, batch_id: int) -> None:
        n_before = monitor.n_logged_before(accepted.sparkSession, batch_id)
        log_df, n_new = assign_row_numbers(
            accepted, ["request_id"], "log_no", start=n_before + 1
        )
        run_concurrently(
            accepted.sparkSession,
            partial(tables.write_version, log_df, f"{folder}/log", batch_id),
            partial(monitor.add_batch, log_df, n_before, n_new, batch_id),
        )

    accepted = requests.accepted(
        requests.validate(runtime.deduplicate_requests(stream))
    )
    return runtime.start(
        spark,
        runtime.for_each_batch(accepted, log_and_check),
        f"{folder}/checkpoint",
        interval,
    )


def read_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all accepted requests with their `log_no`."""
    return tables.read_appended(spark, f"{folder}/log")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read one summary row per completed drift check."""
    if not tables.list_versions(spark, f"{folder}/alerts"):
        return create_local_df(spark, [], _ALERT_SCHEMA)
    return tables.read_appended(spark, f"{folder}/alerts")


def read_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the drift test and result for each shared feature at the latest check."""
    return tables.read_latest(spark, f"{folder}/report")
