"""Ranking quality of a risk score: exact curves and metrics, and cheaper approximations with bounded error.

Inputs have a finite `score` (higher is riskier) and the label. `by` lists grouping columns such as model or fold.
A threshold flags all rows with `score >= threshold`, so tied rows are always flagged together.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskframe.frames import (
    aggregate,
    materialize_lookup,
    with_sql_columns,
    partition_by_clause,
)
from riskframe.functions.numbers import is_finite
from riskframe.functions.sql_text import double, string
from riskframe.operators.ordering import running_totals
from riskframe.schema import EXTERNAL_SCORE_COLS, KEY_COL, LABEL_COL

REVIEW_FRACTION = 0.2
F1_EPSILON = 1e-8
SKETCH_ACCURACY = 10_000
_PIVOT_BITS = 10

_CLASS_COUNT_AGGREGATES = {
    "pos": f"count_if({LABEL_COL} = 1)",
    "neg": f"count_if({LABEL_COL} = 0)",
}


def unpivot_external_scores(
    applications: DataFrame, columns: Sequence[str] = EXTERNAL_SCORE_COLS
) -> DataFrame:
    """Return one row per application and agency (`scorer`) that rated it, inverting scores so higher is riskier."""
    stack_args = ", ".join(f"{string(name)}, 1D - {name}" for name in columns)
    unpivoted_df = applications.selectExpr(
        KEY_COL, LABEL_COL, f"stack({len(columns)}, {stack_args}) AS (scorer, score)"
    )
    return unpivoted_df.filter(is_finite("score"))


def count_labels_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count defaults (`pos`) and repaid loans (`neg`) per score. Map-side aggregation avoids skew on common scores."""
    return aggregate(scored, [*by, "score"], **_CLASS_COUNT_AGGREGATES)


def thresholds(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct score, with the defaults (`tp`) and repaid loans (`fp`) flagged at that threshold."""
    count_cols = ["pos", "neg"]
    return running_totals(
        count_labels_by_score(scored, by),
        by,
        ["score"],
        count_cols,
        descending=True,
        look_ahead=count_cols,
    ).selectExpr(
        *by,
        "score AS threshold",
        "pos",
        "neg",
        "pos_so_far AS tp",
        "neg_so_far AS fp",
        "pos_total AS n_positive",
        "neg_total AS n_negative",
        "pos <=> pos_next AND neg <=> neg_next AS step_repeats",
    )


def _with_precision_recall(table: DataFrame) -> DataFrame:
    return with_sql_columns(
        table,
        n_flagged="tp + fp",
        precision="tp / (tp + fp)",
        recall="try_divide(tp, n_positive)",
    )


def _add_curve_origin(
    table: DataFrame, by: Sequence[str], point_expr: str, origin_expr: str
) -> DataFrame:
    """Emit one curve point per row, plus the origin (no rows flagged) at each group's highest threshold."""
    return table.selectExpr(
        *by,
        f"inline(IF(tp + fp = pos + neg, array({origin_expr}, {point_expr}), array({point_expr})))",
    )


def roc_curve(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC points from the output of `thresholds`, dropping collinear points between two equal steps."""

    def point_sql(threshold: str, tp: str, fp: str) -> str:
        return f"""struct({tp} + {fp} AS n_flagged, {threshold} AS threshold, {tp} AS tp, {fp} AS fp,
            try_divide({tp}, n_positive) AS tpr, try_divide({fp}, n_negative) AS fpr)"""

    vertices_df = table.filter("NOT step_repeats OR tp + fp = pos + neg")
    return _add_curve_origin(
        vertices_df,
        by,
        point_sql("threshold", "tp", "fp"),
        point_sql("double(NULL)", "0L", "0L"),
    )


def pr_curve(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall for each row of `thresholds`, and add the endpoint (precision 1, recall 0)."""
    origin_expr = "struct(0L AS n_flagged, double(NULL) AS threshold, 1D AS precision, 0D AS recall)"
    return _add_curve_origin(
        _with_precision_recall(table),
        by,
        "struct(n_flagged, threshold, precision, recall)",
        origin_expr,
    )


def compute_ranking_metrics(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `thresholds` into class counts, ROC AUC, Gini, average precision and the max-F1 point (`best`).

    Tied pairs count as 0.5 in the AUC, average precision is not interpolated, and F1 ties go to the lowest threshold.
    """
    points_df = with_sql_columns(
        _with_precision_recall(table),
        f1=f"2 * precision * recall / (precision + recall + {double(F1_EPSILON)})",
    )
    metrics_df = aggregate(
        points_df,
        by,
        n_positive="coalesce(sum(pos), 0)",
        n_negative="coalesce(sum(neg), 0)",
        auc="try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))",
        ap="try_divide(sum(pos * precision), sum(pos))",
        mean_score="try_divide(sum((pos + neg) * threshold), sum(pos + neg))",
        best="""max_by(struct(threshold, n_flagged, precision, recall, f1), (f1, -threshold))
            FILTER (WHERE f1 IS NOT NULL)""",
    )
    return with_sql_columns(metrics_df, gini="2 * auc - 1")


def compute_model_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate a model with `compute_ranking_metrics`. Ranking metrics are null unless both classes are present."""
    return compute_ranking_metrics(thresholds(scored, by), by).selectExpr(
        *by,
        "n_positive + n_negative AS n_rows",
        "n_positive AS n_defaults",
        "mean_score",
        "auc",
        "gini",
        "IF(auc IS NULL, NULL, ap) AS ap",
        "IF(auc IS NULL, NULL, best.threshold) AS best_threshold",
    )


def review_order(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank rows by descending score, breaking ties by descending id, and add the cumulative default count."""
    input_df = scored.selectExpr(
        *by, "score", KEY_COL, f"bigint({LABEL_COL}) AS pos", "1L AS one"
    )
    return running_totals(
        input_df, by, ["score", KEY_COL], ["one", "pos"], descending=True
    ).selectExpr(
        *by,
        KEY_COL,
        "score",
        "pos",
        "one_so_far AS rank_no",
        "pos_so_far AS n_caught",
        "one_total AS n_rows",
        "pos_total AS n_positive",
    )


def cap_curve(ranked_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the cumulative accuracy profile (CAP) curve from the output of `review_order`."""
    return ranked_df.selectExpr(
        *by,
        "rank_no",
        KEY_COL,
        "rank_no / n_rows AS frac_reviewed",
        "try_divide(n_caught, n_positive) AS frac_caught",
    )


def compute_capture_rate(
    ranked_df: DataFrame,
    by: Sequence[str] = (),
    review_fraction: float = REVIEW_FRACTION,
) -> DataFrame:
    """Compute the percentage of defaults captured in the top floor(review_fraction * n) + 1 rows of `review_order`."""
    fraction = Fraction(str(review_fraction))
    cutoff_rank = (
        f"least(n_rows * {fraction.numerator} DIV {fraction.denominator} + 1, n_rows)"
    )
    return ranked_df.filter(f"rank_no = {cutoff_rank}").selectExpr(
        *by,
        "n_rows",
        "rank_no AS n_reviewed",
        "n_caught",
        "try_divide(100D * n_caught, n_positive) AS capture_pct",
        "score AS cutoff_score",
    )


def cap_baselines(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the CAP curves of a perfect ranking and a random ranking."""
    base_rates_df = aggregate(scored, by, base_rate=f"avg({LABEL_COL})").filter(
        "base_rate IS NOT NULL"
    )
    return base_rates_df.selectExpr(
        *by,
        """stack(5,
            'perfect', 1L, 0D, 0D, 'perfect', 2L, base_rate, 1D, 'perfect', 3L, 1D, 1D,
            'random', 1L, 0D, 0D, 'random', 2L, 1D, 1D) AS (curve, point_no, frac_reviewed, frac_caught)""",
    )


def _with_group_aggregates(
    scored: DataFrame, by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Join each group's aggregates back onto its rows. Each aggregate must be an array of doubles."""
    keyed_df = scored.selectExpr(
        "*", f"struct({', '.join([*by, 'score IS NULL AS unscored'])}) AS _group"
    )
    row_bytes = " + ".join(
        [
            "octet_length(string(_group))",
            *(f"8 * greatest(size({name}), 8)" for name in agg_exprs),
        ]
    )
    return keyed_df.join(
        materialize_lookup(aggregate(keyed_df, ["_group"], **agg_exprs), row_bytes),
        "_group",
    )


def approx_ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC within 0.001 and average precision within 0.004, in two scans and without a sort.

    Scores are binned using about a thousand quantiles of the defaulters' scores as pivots. Rows equal to a pivot get
    their own bin, so heavy ties stay exact, and a bin between two pivots holds at most 0.12% of the defaulters. Only
    the order within those narrow bins is unknown, so each uses the midpoint of its possible contributions.
    """
    n_steps = 2**_PIVOT_BITS
    quantile_levels = ", ".join(double(step / n_steps) for step in range(1, n_steps))
    pivots_expr = f"percentile_approx(score, array({quantile_levels}), {SKETCH_ACCURACY}) FILTER (WHERE {LABEL_COL} = 1)"
    binned_df = with_sql_columns(
        _with_group_aggregates(scored, by, pivots=pivots_expr), n_passed="0"
    )
    for stride in (2**bit for bit in reversed(range(_PIVOT_BITS))):
        binned_df = with_sql_columns(
            binned_df,
            n_passed=f"n_passed + IF(get(pivots, n_passed + {stride - 1}) <= score, {stride}, 0)",
        )
    binned_df = with_sql_columns(binned_df, tied="get(pivots, n_passed - 1) <=> score")

    window_spec = f"{partition_by_clause(by)} ORDER BY n_passed DESC, tied"
    bin_counts_df = with_sql_columns(
        aggregate(binned_df, [*by, "n_passed", "tied"], **_CLASS_COUNT_AGGREGATES),
        tp=f"sum(pos) OVER ({window_spec})",
        fp=f"sum(neg) OVER ({window_spec})",
    )
    mid_tp = "(tp - (pos - 1) / 2)"
    precision_expr = f"IF(tied, tp / (tp + fp), ({mid_tp} / ({mid_tp} + fp - neg) + {mid_tp} / ({mid_tp} + fp)) / 2)"
    metrics_df = aggregate(
        bin_counts_df,
        by,
        n_positive="coalesce(sum(pos), 0)",
        n_negative="coalesce(sum(neg), 0)",
        auc="try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))",
        ap=f"try_divide(sum(pos * {precision_expr}), sum(pos))",
    )
    return metrics_df.selectExpr(
        *by, "n_positive", "n_negative", "auc", "2 * auc - 1 AS gini", "ap"
    )


def approx_review_cutoffs(
    scored: DataFrame, by: Sequence[str] = (), percentages: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Estimate the score cutoff for each review percentage with a sketch, and count exactly the rows it flags."""
    quantile_levels = ", ".join(
        double(1 - percentage / 100) for percentage in percentages
    )
    with_cutoffs_df = _with_group_aggregates(
        scored,
        by,
        cutoffs=f"percentile_approx(score, array({quantile_levels}), {SKETCH_ACCURACY})",
    )
    review_structs = ", ".join(
        f"""struct({percentage}L AS review_pct, count(*) AS n_rows, max(cutoffs[{index}]) AS cutoff_score,
            count_if(score >= cutoffs[{index}]) AS n_flagged,
            count_if(score >= cutoffs[{index}] AND {LABEL_COL} = 1) AS n_caught)"""
        for index, percentage in enumerate(percentages)
    )
    return aggregate(
        with_cutoffs_df, by, reviews=f"array({review_structs})"
    ).selectExpr(*by, "inline(reviews)")
