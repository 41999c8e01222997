import math
from random import Random

import pytest

from tablework.ml.network import fit_network, with_predicted_label
from tablework.ml.quality import evaluate_classification
from tests.comparing import assert_same_rows
from tests.ml.brute_force import weighted_precision_and_f1


@pytest.fixture
def flights(spark):
    """Flights delayed in strong wind and always at a quarter of 601 airports (more than any tree has bins)."""
    return spark.range(6000).selectExpr(
        "id",
        "string(id % 601) AS airport",
        "pmod(hash(id), 10) AS wind",
        "int(wind > 7 OR id % 601 % 4 = 0) AS label",
    )


def test_network_learns_nonlinear_decision_boundary(spark):
    xor_df = spark.range(400).selectExpr(
        "id",
        "array(id % 2 + sin(id) / 9, id div 2 % 2 + cos(id) / 9) AS point",
        "if(id % 4 IN (0, 3), -7, 90) AS label",
    )
    model = fit_network(xor_df.filter("id < 300"), "point", "label", hidden=[8])
    assert (
        with_predicted_label(xor_df.filter("id >= 300"), model, "point")
        .filter("prediction = label")
        .count()
        >= 95
    )


@pytest.mark.parametrize("answers", [[0], [1], [0, 0, 1]])
def test_classification_metrics_match_reference(frame, answers):
    labels = Random(1).choices([0, 0, 0, 1], k=200)
    predictions = Random(2).choices(answers, k=200)
    pairs = list(zip(labels, predictions))
    confusion = [pairs.count(pair) for pair in [(1, 1), (0, 1), (1, 0), (0, 0)]]
    expected = (
        *confusion,
        (confusion[0] + confusion[3]) / 200,
        *map(float, weighted_precision_and_f1(labels, predictions)),
    )
    assert_same_rows(
        evaluate_classification(frame("label int, prediction int", pairs)), [expected]
    )


def test_classification_metrics_on_empty_input(frame):
    assert_same_rows(
        evaluate_classification(frame("label int, prediction int")),
        [(0, 0, 0, 0, None, None, None)],
    )
