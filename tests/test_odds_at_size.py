"""Title odds for a synthetic league with many owners."""

import pytest

from scoreloom.models.odds import simulate_title_odds
from tests.measuring import shuffled


def test_simulation_does_not_shuffle_a_row_per_trial(spark):
    num_owners = 501
    totals = spark.range(2 * num_owners).selectExpr(
        "string(id div 2) AS fantasy_team",
        "string(id % 2) AS tag",
        "double(id) AS points",
    )
    with shuffled(spark) as shuffle_metrics:
        results = simulate_title_odds(totals).collect()
    assert len(results) == num_owners and shuffle_metrics.rows < 1000 * num_owners
    for name, *odds in results:
        num_weaker = int(name)
        probabilities = [
            float(num_weaker == num_owners - 1),
            float(num_weaker >= num_owners // 2),
        ]
        assert odds == pytest.approx([2 * num_weaker, 7 * num_weaker, *probabilities])
