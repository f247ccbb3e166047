import random

import pytest

from corvane.llm.quality import quantile_steps
from tests.llm.corpora import table
from tests.support import assert_same_rows

GROUPS = {
    "spread": random.Random(0).choices(range(-500, 40_000), k=3_000),
    "band edges": [-1, 0, 199, 200, 399, 400],
    "ties": [7] * 50 + [9_000] * 50,
    "alone": [123],
}


@pytest.mark.parametrize("quantile", [0.001, 0.5, 0.9, 1.0])
def test_bucketed_search_returns_exact_quantile(spark, quantile):
    rows = [(group, step) for group, steps in GROUPS.items() for step in steps]
    expected = [
        (
            group,
            next(
                step
                for n, step in enumerate(sorted(steps), 1)
                if n / len(steps) >= quantile
            ),
        )
        for group, steps in GROUPS.items()
    ]
    steps_df = table(spark, rows, "group string, step long")
    assert_same_rows(quantile_steps(steps_df, quantile), expected)
