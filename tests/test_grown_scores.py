"""Tests that vectorized scoring of models trained on packed rows matches their MLlib pipelines."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from paysieve.models.training import BoostedTrees, RandomForest, fit, predict
from tests.support import get_physical_plan
from tests.test_boosting import FEATURES, make_noisy_df


@pytest.mark.parametrize(
    "learner", [RandomForest(trees=5, depth=4), BoostedTrees(trees=3, depth=3)]
)
def test_vectorized_scoring_matches_mllib(spark, monkeypatch, learner):
    for name in ("MLLIB_FOREST_ROWS", "MLLIB_BOOSTED_ROWS"):
        monkeypatch.setattr(f"paysieve.models.training.{name}", 0)
    df = make_noisy_df(spark, 4000)
    pipeline = fit(learner, df, FEATURES).pipeline

    scored_df = predict(pipeline, df)
    expected = [row.probability[1] for row in pipeline.transform(df).collect()]
    assert scored_df.columns == [*df.columns, "p"]
    assert get_physical_plan(scored_df).count(") ArrowEvalPython") == 1
    assert np.allclose(
        [row.p for row in scored_df.collect()], expected, rtol=0, atol=1e-12
    )
    with pytest.raises(SparkRuntimeException, match="null or NaN"):
        predict(pipeline, df.withColumn("a", F.expr("nullif(a, 3)"))).collect()
