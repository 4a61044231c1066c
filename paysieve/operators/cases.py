"""Error analysis of a scored holdout set, by case and by risk tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.verdicts import FLAG_THRESHOLD, RISK_TIERS, risk_tier
from paysieve.operators.metrics import filter_valid_scores
from paysieve.operators.ordering import running_totals

_THRESHOLD_SQL = f"{FLAG_THRESHOLD}D"


def _predictions_per_case(scores: DataFrame) -> DataFrame:
    """Collect each case's predictions into ``verdicts``, one per model, deduplicating before the shuffle."""
    predictions = F.expr(
        "sort_array(collect_set(struct(model_name, true_label, p))) AS verdicts"
    )
    return filter_valid_scores(scores).groupBy("case_id").agg(predictions)


def false_negatives(scores: DataFrame) -> DataFrame:
    """Return each model's false negatives, the cost of flagging them and how many other models flagged them.

    ``extra_false_alarms`` counts the false positives added by lowering the threshold to the fraud's
    score. Legitimate cases therefore sort first when scores are tied.
    """
    unflagged = (
        _predictions_per_case(scores)
        .selectExpr(
            "case_id",
            f"bigint(size(filter(verdicts, it -> it.p > {_THRESHOLD_SQL}))) AS caught_by",
            "verdicts",
        )
        .selectExpr("case_id", "caught_by", "inline(verdicts)")
        .filter(f"p <= {_THRESHOLD_SQL}")
    )
    fraud_keys = (
        F.expr(f"IF(true_label = 1, {name}, NULL) AS {name}")
        for name in ("case_id", "caught_by")
    )
    counts = unflagged.groupBy("model_name", "p", *fraud_keys).agg(
        F.expr("count_if(true_label = 0) AS legitimate")
    )
    order = [F.desc("p"), F.asc_nulls_first("case_id")]
    return (
        running_totals(
            counts, ["model_name"], order, {"extra_false_alarms": "legitimate"}
        )
        .filter("case_id IS NOT NULL")
        .select("model_name", "case_id", "p", "extra_false_alarms", "caught_by")
    )


def disagreements(scores: DataFrame) -> DataFrame:
    """Compare the predictions and scores of each pair of models on the cases that both scored."""
    only_a = f"a.p > {_THRESHOLD_SQL} AND b.p <= {_THRESHOLD_SQL}"
    only_b = f"b.p > {_THRESHOLD_SQL} AND a.p <= {_THRESHOLD_SQL}"
    return (
        _predictions_per_case(scores)
        .selectExpr("verdicts", "posexplode(verdicts) AS (place, a)")
        .selectExpr("a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
        .groupBy(F.expr("a.model_name AS model_a"), F.expr("b.model_name AS model_b"))
        .agg(
            F.expr("count(*) AS n_cases"),
            F.expr(
                f"count_if(a.p > {_THRESHOLD_SQL} AND b.p > {_THRESHOLD_SQL}) AS both_flag"
            ),
            F.expr(f"count_if({only_a}) AS only_a"),
            F.expr(f"count_if({only_b}) AS only_b"),
            F.expr(f"count_if({only_a} AND a.true_label = 1) AS frauds_only_a"),
            F.expr(f"count_if({only_b} AND b.true_label = 1) AS frauds_only_b"),
            F.expr("avg(abs(a.p - b.p)) AS mean_abs_gap"),
        )
    )


def tier_summary(scores: DataFrame) -> DataFrame:
    """Summarise volume, flagged cases, mean score and frauds per model and risk tier, including empty tiers."""
    count_exprs = {
        "n_rows": "count(*)",
        "flagged": f"count_if(p > {_THRESHOLD_SQL})",
        "labelled": "count(true_label)",
        "frauds": "count_if(true_label = 1)",
    }
    struct_fields = ", ".join(f"'{name}', {sql}" for name, sql in count_exprs.items())
    return (
        scores.filter("p IS NOT NULL")
        .groupBy("model_name", risk_tier("p").alias("risk_tier"))
        .agg(
            F.expr(
                f"named_struct({struct_fields}, 'mean_probability', avg(100 * p)) AS figures"
            )
        )
        .groupBy("model_name")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(risk_tier, figures))) AS tiers"
            ),
            F.expr("sum(figures.frauds) AS all_frauds"),
        )
        .withColumn("risk_tier", F.explode(F.lit(list(RISK_TIERS))))
        .selectExpr("model_name", "risk_tier", "all_frauds", "tiers[risk_tier] AS tier")
        .selectExpr(
            "model_name",
            "risk_tier",
            *(f"coalesce(tier.{name}, 0) AS {name}" for name in count_exprs),
            "tier.mean_probability",
            "try_divide(tier.frauds, tier.labelled) AS fraud_rate",
            "try_divide(coalesce(tier.frauds, 0), all_frauds) AS share_of_frauds",
        )
    )
