"""Run jobs from the command line. Jobs share their outputs through a common workspace directory."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.model.bundle import Bundle
from riskframe.model.growth import BoostingParams
from riskframe.operators import backtests
from riskframe.operators.drift import DriftConfig
from riskframe.operators.request_features import FeatureAlignment
from riskframe.plans import (
    feature_table,
    ingest,
    lifecycle,
    model_store,
    monitoring,
    scoring,
    training,
)
from riskframe.plans.workspace import Workspace
from riskframe.queries import catalog
from riskframe.session import build_session
from riskframe.sources import answers, bundles, deliveries, runs, tables
from riskframe.sources.request_files import read_requests
from riskframe.streaming import drift_alerts, runtime, service, totals
from riskframe.streaming.scoring import responses_path, start_scoring

_MAX_DISPLAY_ROWS = 40
_REQUESTS_HELP = (
    "a Parquet table of requests, or a .jsonl file with one request body per line"
)

Job = Callable[[SparkSession, Namespace], DataFrame | None]


def _tables(args: Namespace) -> str:
    return args.tables or args.workspace.tables


def _load_bundle(spark: SparkSession, args: Namespace) -> Bundle:
    if args.model:
        return bundles.read_bundle(spark, _tables(args), args.model)
    return bundles.load_bundle(spark, args.workspace.bundle, args.run_id)


def _build_boosting_params(args: Namespace) -> BoostingParams:
    return BoostingParams(n_trees=args.trees, learning_rate=args.learning_rate)


def _build_scoring_options(args: Namespace) -> scoring.ScoringOptions:
    alignment = FeatureAlignment(args.case_sensitive, args.keep_missing)
    return scoring.ScoringOptions(alignment=alignment, explain=not args.no_reasons)


def _read_prediction_log(spark: SparkSession, args: Namespace) -> DataFrame:
    path = (
        responses_path(args.workspace.stream(args.streamed))
        if args.streamed
        else args.workspace.answers
    )
    return answers.read_prediction_log(spark, path)


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_requests(spark, args.requests, args.workspace.request_files)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the CSV sources into stored tables."""
    return ingest.ingest(spark, args.sources, _tables(args))


def _features(spark: SparkSession, args: Namespace) -> None:
    """Build and store the feature table."""
    feature_table.rebuild_feature_table(spark, _tables(args), args.workspace.features)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a delivery of new and corrected applications into the stored feature table."""
    workspace = args.workspace
    merged_df = feature_table.merge_delivery(
        spark, _tables(args), args.delivery, workspace.features, workspace.bad_lines
    )
    return merged_df.groupBy("merge_action").count()


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, calibrate and save a model with its drift baseline."""
    if not args.stored_features:
        _features(spark, args)
    features_df = feature_table.read_feature_table(spark, args.workspace.features)
    if args.method == "study":
        return training.study(
            features_df, args.workspace, _build_boosting_params(args), args.exclude
        )
    if args.method == "cross-fit":
        return training.train_cross_fitted(
            features_df, args.workspace, _build_boosting_params(args), args.exclude
        ).summary
    bundle, split = training.train_on_disjoint_splits(
        features_df, args.workspace, _build_boosting_params(args), args.exclude
    )
    evaluation_df = backtests.evaluate_bundles(split.holdout(features_df), [bundle])
    stored_df = tables.store(evaluation_df, args.workspace.report("evaluation"))
    runs.record_evaluation(spark, args.workspace.runs, stored_df.first())
    return stored_df


def _list_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the metrics of all training runs."""
    return runs.read_runs(spark, args.workspace.runs).orderBy("run_id", "metric")


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back to the model and drift baseline of an earlier run."""
    model_store.roll_back(spark, args.workspace, args.run_id)


def _decide(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make credit decisions for a delivery of applications, using each applicant's stored history."""
    delivery_df = deliveries.read_delivery(spark, args.delivery)
    scored_df = scoring.score_delivery(
        delivery_df, _tables(args), _load_bundle(spark, args), args.workspace.delivery
    )
    return scored_df.groupBy("decision").count()


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table of requests and append the new ones to the prediction log."""
    requests_df = _load_requests(spark, args)
    scored_df = scoring.score_requests(
        requests_df,
        _load_bundle(spark, args),
        args.workspace.answers,
        _build_scoring_options(args),
    )
    if args.responses:
        answers.write_responses(scored_df, args.workspace.responses)
    return scored_df.groupBy("decision").count()


def _report_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the predictions served and the active threshold."""
    return monitoring.scoring_status(
        _read_prediction_log(spark, args), _load_bundle(spark, args).threshold
    )


def _check_drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the logged requests with the training baseline."""
    workspace = args.workspace
    return monitoring.check_drift(
        _read_prediction_log(spark, args),
        workspace.baseline,
        workspace.drift_report,
        args.retrain_share,
    )


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """If the requests have drifted, train a challenger on the stored feature table."""
    features_df = feature_table.read_feature_table(spark, args.workspace.features)
    champion = _load_bundle(spark, args)
    log_df = _read_prediction_log(spark, args)
    baseline_path = args.workspace.baseline
    return lifecycle.retrain_on_drift(
        log_df,
        baseline_path,
        features_df,
        champion,
        args.challenger,
        _build_boosting_params(args),
    )


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, train, score and check for drift, resuming after the last completed stage."""
    lifecycle.run_all(
        spark,
        args.sources,
        _load_requests(spark, args),
        args.workspace,
        _build_boosting_params(args),
    )
    return tables.read_latest(spark, args.workspace.drift_verdict)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a directory."""
    read_stream = (
        runtime.read_payments if args.job == "installments" else runtime.read_requests
    )
    stream_df = read_stream(spark, args.inbox, args.files_per_batch)
    sink_options = {
        "folder": args.workspace.stream(args.job),
        "interval": args.interval,
    }
    if args.job == "score":
        query = start_scoring(
            stream_df,
            _load_bundle(spark, args),
            options=_build_scoring_options(args),
            **sink_options,
        )
    elif args.job == "serve":
        service_options = {
            "options": _build_scoring_options(args),
            "every": args.check_every,
        }
        query = service.start_service(
            stream_df,
            _load_bundle(spark, args),
            args.workspace.baseline,
            **service_options,
            **sink_options,
        )
    elif args.job == "alerts":
        query = drift_alerts.start_drift_alerts(
            stream_df, args.workspace.baseline, every=args.check_every, **sink_options
        )
    elif args.job == "decisions":
        query = totals.start_daily_decisions(
            stream_df, _load_bundle(spark, args), **sink_options
        )
    elif args.job == "rejections":
        query = totals.start_rejection_counts(stream_df, **sink_options)
    else:
        applications_df = tables.read_table(spark, _tables(args), "application_train")
        query = totals.start_installment_features(
            stream_df, applications_df, **sink_options
        )
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query and save its result as a report."""
    result_df = catalog.all_queries()[args.name](spark, _tables(args))
    return tables.store(result_df, args.workspace.report(args.name))


def _add_training_options(command: ArgumentParser) -> None:
    command.add_argument("--trees", type=int, default=BoostingParams.n_trees)
    command.add_argument(
        "--learning-rate", type=float, default=BoostingParams.learning_rate
    )


def _add_scoring_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--no-reasons", action="store_true", help="skip the five reasons per request"
    )
    command.add_argument(
        "--case-sensitive",
        action="store_true",
        help="match feature names in exact letter case",
    )
    command.add_argument(
        "--keep-missing",
        action="store_true",
        help="pass absent features as missing, not as 0",
    )


def _add_model_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--model", help="a bundle in the model tables, instead of the workspace's own"
    )
    command.add_argument(
        "--run-id", help="an earlier run of the workspace, instead of the active one"
    )


def _add_log_option(command: ArgumentParser) -> None:
    arg_options = {"nargs": "?", "const": "score", "choices": ["score", "serve"]}
    command.add_argument(
        "--streamed",
        **arg_options,
        help="read the log of this streaming job, not that of `score`",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskframe", description=__doc__)
    parser.add_argument(
        "--workspace", type=Workspace, required=True, help="the folder for all outputs"
    )
    parser.add_argument(
        "--tables", help="the folder of stored tables, if it is not the workspace's own"
    )
    parser.add_argument(
        "--master", help="the Spark master, if `spark-submit` names none"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Job, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(run=job)
        for add_options in option_sets:
            add_options(command)
        return command

    add_command("ingest", _ingest).add_argument(
        "sources", help="the folder of CSV sources"
    )
    add_command("features", _features)
    add_command("merge", _merge).add_argument(
        "delivery", help="a folder of headed CSV files"
    )

    train = add_command("train", _train, _add_training_options)
    train.add_argument(
        "--method", choices=["cross-fit", "disjoint", "study"], default="cross-fit"
    )
    train.add_argument(
        "--exclude",
        nargs="+",
        default=(),
        metavar="FEATURE",
        help="features to leave out",
    )
    train.add_argument(
        "--stored-features",
        action="store_true",
        help="do not rebuild the feature table first",
    )
    add_command("runs", _list_runs)
    add_command("rollback", _rollback).add_argument(
        "run_id", help="as listed by `runs`"
    )
    add_command("decide", _decide, _add_model_option).add_argument(
        "delivery", help="a folder of headed CSV files"
    )

    score = add_command("score", _score, _add_model_option, _add_scoring_options)
    score.add_argument("requests", help=_REQUESTS_HELP)
    score.add_argument(
        "--responses", action="store_true", help="also write the results as JSON lines"
    )
    add_command("status", _report_status, _add_model_option, _add_log_option)
    add_command("drift", _check_drift, _add_log_option).add_argument(
        "--retrain-share", type=float, default=DriftConfig.retrain_share
    )

    retrain = add_command(
        "retrain", _retrain, _add_model_option, _add_log_option, _add_training_options
    )
    retrain.add_argument(
        "challenger", type=Workspace, help="the workspace for the new model"
    )

    run_all = add_command("run-all", _run_all, _add_training_options)
    run_all.add_argument("sources", help="the folder of CSV sources")
    run_all.add_argument("requests", help=_REQUESTS_HELP)

    stream = add_command("stream", _run_stream, _add_model_option, _add_scoring_options)
    stream.add_argument(
        "job",
        choices=["serve", "score", "alerts", "decisions", "rejections", "installments"],
    )
    stream.add_argument("inbox", help="the folder in which requests or payments land")
    stream.add_argument(
        "--interval",
        help='such as "30 seconds"; without it, the job drains the inbox and stops',
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--check-every",
        type=int,
        default=drift_alerts.DEFAULT_CHECK_INTERVAL,
        help="requests per drift check",
    )

    add_command("query", _run_query).add_argument(
        "name", choices=list(catalog.all_queries()), metavar="name"
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the parsed command and show the first rows of its report, if any."""
    if (report_df := args.run(spark, args)) is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
