"""Model evaluation metrics, computed from a DataFrame of ``model_name``, ``true_label`` and ``p``.

Rows with a null label or score are ignored. Results have one row, or one curve, per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.amounts import ratio_or_zero
from paysieve.functions.names import aliased_columns
from paysieve.functions.verdicts import CLASS_LABELS, FLAG_THRESHOLD
from paysieve.operators.ordering import running_totals
from paysieve.runtime import pin

# The precision floors, in percent, for which thresholds are tuned.
PRECISION_FLOORS = (50, 80, 94)

# Bin resolution and error tolerances for approximate metrics. There are enough bins per unit of log-odds
# to distinguish scores with four decimal places.
BINS_PER_LOG_ODD = 4096
ROC_AUC_TOLERANCE = 0.002
AVERAGE_PRECISION_TOLERANCE = 0.01

_FLAGGED = f"p > {FLAG_THRESHOLD}D"
_CONFUSION_EXPRS = {
    "tp": f"sum(IF({_FLAGGED}, frauds, 0))",
    "fp": f"sum(IF({_FLAGGED}, legitimate, 0))",
    "fn": f"sum(IF({_FLAGGED}, 0, frauds))",
    "tn": f"sum(IF({_FLAGGED}, 0, legitimate))",
}
_COUNT_EXPRS = {"n_rows": "sum(frauds + legitimate)", "frauds": "sum(frauds)"}
# Both AUC metrics use the cumulative tp and fp at each score. The pair count is a double to avoid overflow.
_PAIR_COUNT_EXPR = "double(sum(frauds)) * sum(legitimate)"
_AUC_EXPRS = {
    "roc_auc": f"try_divide(sum(legitimate * (tp - frauds / 2)), {_PAIR_COUNT_EXPR})",
    "average_precision": "coalesce(try_divide(sum(frauds * (tp / (tp + fp))), sum(frauds)), 0D)",
}


def _aggregate_by_model(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    return df.groupBy("model_name").agg(*aliased_columns(agg_exprs))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a score."""
    return scores.filter("true_label IS NOT NULL AND p IS NOT NULL")


def _to_class_counts(scores: DataFrame) -> DataFrame:
    return filter_valid_scores(scores).selectExpr(
        "model_name", "p", "true_label AS frauds", "1 - true_label AS legitimate"
    )


def score_counts(scores: DataFrame) -> DataFrame:
    """Count ``frauds`` and ``legitimate`` rows per model and distinct score."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in ("frauds", "legitimate"))
    return _to_class_counts(scores).groupBy("model_name", "p").agg(*sums)


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Extend :func:`score_counts` with ``point_no`` and cumulative ``tp`` and ``fp``, by descending score.

    ``all_tp`` and ``all_fp`` are the model's class totals. All exact curves and AUC metrics derive from this.
    """
    sums = {"point_no": "1", "tp": "frauds", "fp": "legitimate"}
    return running_totals(score_counts(scores), ["model_name"], [F.desc("p")], sums)


def confusion_cells(scores: DataFrame) -> DataFrame:
    """Return the confusion matrix as ``n_rows`` for all four pairs of ``actual`` and ``predicted`` class."""
    return _aggregate_by_model(_to_class_counts(scores), _CONFUSION_EXPRS).selectExpr(
        "model_name",
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)",
    )


def _class_metric_columns(
    prefix: str, tp_col: str, fp_col: str, fn_col: str
) -> dict[str, Column]:
    return {
        f"{prefix}_precision": ratio_or_zero(tp_col, f"{tp_col} + {fp_col}"),
        f"{prefix}_recall": ratio_or_zero(tp_col, f"{tp_col} + {fn_col}"),
        f"{prefix}_f1": ratio_or_zero(
            f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"
        ),
    }


def class_report(scores: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""

    def format_row(name: str, template: str, support: str) -> str:
        metric_exprs = (
            template.format(score=metric) for metric in ("precision", "recall", "f1")
        )
        return f"'{name}', {', '.join(metric_exprs)}, {support}"

    n_legitimate = "(tn + fp)"
    n_frauds = "(tp + fn)"
    n_total = "(tp + fp + fn + tn)"
    weighted_avg = f"(legitimate_{{score}} * {n_legitimate} + fraud_{{score}} * {n_frauds}) / {n_total}"
    report_rows = (
        format_row(CLASS_LABELS[0], "legitimate_{score}", n_legitimate),
        format_row(CLASS_LABELS[1], "fraud_{score}", n_frauds),
        f"'accuracy', double(NULL), double(NULL), (tp + tn) / {n_total}, {n_total}",
        format_row("macro avg", "(legitimate_{score} + fraud_{score}) / 2", n_total),
        format_row("weighted avg", weighted_avg, n_total),
    )
    columns = "report_row, precision_score, recall_score, f1_score, support"
    return (
        _aggregate_by_model(_to_class_counts(scores), _CONFUSION_EXPRS)
        .withColumns(
            _class_metric_columns("fraud", "tp", "fp", "fn")
            | _class_metric_columns("legitimate", "tn", "fn", "fp")
        )
        .selectExpr(
            "model_name",
            f"stack({len(report_rows)}, {', '.join(report_rows)}) AS ({columns})",
        )
    )


def model_metrics(sweep: DataFrame) -> DataFrame:
    """Compute row counts, confusion counts, fraud-class metrics, exact ROC-AUC and average precision.

    ROC-AUC counts ties as half and is null if only one class is present. Average precision is a step-wise
    sum, not the interpolated area that MLlib reports.
    """
    fraud_metrics = _class_metric_columns("fraud", "tp", "fp", "fn")
    metrics = _aggregate_by_model(
        sweep, _COUNT_EXPRS | _CONFUSION_EXPRS | _AUC_EXPRS
    ).withColumns(fraud_metrics)
    return metrics.selectExpr(
        "model_name", *_COUNT_EXPRS, *_CONFUSION_EXPRS, *fraud_metrics, *_AUC_EXPRS
    )


def join_model_metrics(models: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join :func:`model_metrics` onto ``models``. Models without scored rows get zeros and a null ROC-AUC."""
    zero_fill_cols = [
        name for name in metrics.columns if name not in ("model_name", "roc_auc")
    ]
    return models.join(metrics, "model_name", "left").fillna(0, subset=zero_fill_cols)


def _prepend_origin(sweep: DataFrame) -> DataFrame:
    """Prepend point 0, at which nothing is flagged, to each model's sweep."""
    point = "named_struct('point_no', point_no, 'threshold', p, 'tp', tp, 'fp', fp)"
    origin = (
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'tp', 0L, 'fp', 0L)"
    )
    points = f"inline(IF(point_no = 1, array({origin}, {point}), array({point})))"
    return sweep.selectExpr("model_name", points, "all_tp", "all_fp")


def roc_points(sweep: DataFrame) -> DataFrame:
    """Compute the ROC curve with a point for every distinct score. A rate is null if its class is absent."""
    rates = ("try_divide(fp, all_fp) AS fpr", "try_divide(tp, all_tp) AS tpr")
    return _prepend_origin(sweep).selectExpr(
        "model_name", "point_no", "threshold", "tp", "fp", *rates
    )


def precision_recall_points(sweep: DataFrame) -> DataFrame:
    """Compute the precision-recall curve with a point for every distinct score, starting at precision 1, recall 0."""
    return _prepend_origin(sweep).selectExpr(
        "model_name",
        "point_no",
        "threshold",
        "tp + fp AS flagged",
        "coalesce(try_divide(tp, tp + fp), 1D) AS fraud_precision",
        "coalesce(try_divide(tp, all_tp), 0D) AS fraud_recall",
    )


def best_thresholds(
    sweep: DataFrame, precision_floors: Sequence[int] = PRECISION_FLOORS
) -> DataFrame:
    """Find the threshold with the fewest false negatives per precision floor, preferring the higher one on ties.

    If no threshold meets the floor, only ``default_fn`` (false negatives at the default threshold) is populated.
    """
    meets_floor = "100 * tp >= floor_percent * (tp + fp)"
    return (
        sweep.selectExpr(
            "*",
            f"explode(array({', '.join(map(str, precision_floors))})) AS floor_percent",
        )
        .groupBy("model_name", "floor_percent")
        .agg(
            F.expr(f"max(struct(tp, p, fp)) FILTER (WHERE {meets_floor}) AS best"),
            F.expr("sum(frauds) AS frauds"),
            F.expr(f"{_CONFUSION_EXPRS['fn']} AS default_fn"),
        )
        .selectExpr(
            "model_name",
            "floor_percent",
            "best.p AS threshold",
            "best.tp",
            "best.fp",
            "frauds - best.tp AS fn",
            "best.tp / (best.tp + best.fp) AS fraud_precision",
            "try_divide(best.tp, frauds) AS fraud_recall",
            "default_fn",
        )
    )


def approximate_metrics(scores: DataFrame) -> DataFrame:
    """Estimate ROC-AUC and average precision in one pass over the scores, within the configured tolerances.

    Scores are grouped into equal-width log-odds bins, which bounds the bin count per model and gives the finest
    resolution near 0 and 1. Only the order within a bin is lost, and the bin counts bound the resulting
    error. Models whose error bound exceeds a tolerance fall back to exact evaluation.
    """
    log_odds = "CASE p WHEN 0 THEN -1000 WHEN 1 THEN 1000 ELSE ln(p) - log1p(-p) END"
    cumulative_window = (
        "OVER (PARTITION BY model_name ORDER BY bin DESC ROWS UNBOUNDED PRECEDING)"
    )
    bins = (
        _to_class_counts(scores)
        .groupBy("model_name", F.expr(f"floor({BINS_PER_LOG_ODD} * {log_odds}) AS bin"))
        .agg(
            F.expr("sum(frauds) AS frauds"),
            F.expr("sum(legitimate) AS legitimate"),
            F.expr("double(min(p) < max(p)) AS mixed"),
        )
        .selectExpr(
            "*",
            f"sum(frauds) {cumulative_window} AS tp",
            f"sum(legitimate) {cumulative_window} AS fp",
        )
    )
    precision_range = "try_divide(tp, tp + fp - legitimate) - (tp - frauds + 1) / (tp - frauds + 1 + fp)"
    is_within_tolerance = f"""
        sum(mixed * frauds * legitimate) / 2 <= {ROC_AUC_TOLERANCE}D * {_PAIR_COUNT_EXPR}
        AND coalesce(sum(mixed * frauds * ({precision_range})), 0) <= {AVERAGE_PRECISION_TOLERANCE}D * sum(frauds)"""
    estimates = pin(
        _aggregate_by_model(
            bins, _COUNT_EXPRS | _AUC_EXPRS | {"is_certain": is_within_tolerance}
        )
    )

    approximate_df = estimates.filter("is_certain").drop("is_certain")
    fallback_models = [
        name
        for (name,) in estimates.filter("NOT is_certain").select("model_name").collect()
    ]
    if not fallback_models:
        return approximate_df
    exact_df = model_metrics(
        threshold_sweep(scores.filter(F.col("model_name").isin(fallback_models)))
    )
    return approximate_df.unionByName(exact_df.select(*approximate_df.columns))
