"""Streaming job that scores requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskframe.model.bundle import Bundle
from riskframe.plans.scoring import DEFAULT_OPTIONS, ScoringOptions, answer
from riskframe.streaming import runtime


def responses_path(folder: str) -> str:
    """Return the path from which `sources.answers` reads the stream's results, prediction log and quarantine."""
    return f"{folder}/answers"


def start_scoring(
    requests: DataFrame,
    bundle: Bundle,
    folder: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Write exactly one response per distinct request, across redeliveries and restarts.

    To roll out a new model, stop the stream and restart it on the same folder with the new bundle. Existing responses
    are not rescored, and each row records the bundle that scored it.
    """
    responses = answer(runtime.deduplicate_requests(requests), bundle, options)
    writer = (
        responses.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", responses_path(folder))
    )
    return runtime.start(
        requests.sparkSession, writer, f"{folder}/checkpoint", interval
    )
