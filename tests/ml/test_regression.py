import pytest

from tablework.ml.regression import fit_linear_model, fit_simple_regression
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(0, 1), (1, 3), (1, 3), (5, 11), (None, 7), (7, None)], (4, 2.0, 1.0)),
        ([(3, 1), (3, 2)], (2, None, None)),
        ([], (0, None, None)),
    ],
)
def test_simple_regression_fits_slope_and_intercept(frame, points, expected):
    assert_same_rows(
        fit_simple_regression(frame("x int, y int", points), "x", "y"), [expected]
    )


def test_linear_model_fits_multiple_features(spark, frame):
    train_df = spark.range(50).selectExpr(
        "id AS a", "id % 7 AS b", "2 * a - 3 * b + 1 AS y"
    )
    model = fit_linear_model(train_df, ["a", "b"], "y")
    assert model.transform(
        frame("a int, b int", [(100, 10)])
    ).first().prediction == pytest.approx(171)
