"""Test next-row lookups and prefix sums across ID ranges against a sorted list."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from civicspark.llm.ordering import IdRanges, with_next_value, with_prefix_sum
from civicspark.schemas import LONG, columns
from tests.helpers import make_df, values
from tests.llm.corpus import get_plan_text

SPARSE_IDS = sorted(
    {-(2**63), *range(200), *random.Random(1).sample(range(2**62), 300), 2**63 - 2}
)


def make_id_value_df(spark, ids):
    rows = [{"id": row_id, "value": n} for n, row_id in enumerate(ids)]
    return make_df(spark, columns(id=LONG, value=LONG), reversed(rows))


@pytest.mark.parametrize("ids", [[], [7], [None], [1, 1, 1, 2, 2, None], SPARSE_IDS])
def test_next_value_follows_id_order_and_wraps_around(spark, ids):
    actual = with_next_value(make_id_value_df(spark, ids), "id", "value", "next")
    assert values(actual, "value", "next") == [
        (n, (n + 1) % len(ids)) for n in range(len(ids))
    ]
    assert "SinglePartition" not in get_plan_text(actual)


def test_prefix_sum_accumulates_across_id_ranges(spark):
    df = make_id_value_df(spark, SPARSE_IDS)
    ranges = IdRanges(df, "id")
    assert ranges.count > 10
    actual = with_prefix_sum(df, "before", col("value"), ranges.number(), ["id"])
    expected = accumulate(range(len(SPARSE_IDS)), initial=0)
    assert values(actual, "id", "before") == list(zip(SPARSE_IDS, expected))
