import pytest

from stewardry.operators.learning import LinearModel


def test_linear_model_recovers_coefficients_with_constant_feature(spark):
    training_df = spark.range(500).selectExpr(
        "id % 17 AS a", "id % 5 AS b", "4 AS fixed", "3 + 2.5 * a - b AS y"
    )
    features = ["a", "b", "fixed"]
    model = LinearModel.solve(
        features, training_df.agg(LinearModel.moments(features, "y")).first()[0]
    )
    assert (model.intercept, *model.weights.values()) == pytest.approx(
        (3, 2.5, -1, 0), abs=1e-4
    )
    assert training_df.filter("id = 18").select(model.prediction()).first()[
        0
    ] == pytest.approx(2.5, abs=1e-3)
