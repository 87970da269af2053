"""Test that results stay correct when executor loss forces recomputation mid-job."""

from itertools import islice

import pytest
from pyspark.sql.functions import spark_partition_id

from shopstrata.analytics import queries as analytics
from shopstrata.plans.queries import silver_rows
from shopstrata.session import settings_applied
from tests.rows import to_multiset
from tests.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        silver_rows,
        analytics.user_sessions,
        analytics.search_attribution,
        analytics.product_revenue_classes,
        analytics.products_bought_together,
    ],
    ids=lambda query: query.__name__,
)
def test_recomputed_partitions_are_consistent_with_fetched_rows(
    spark, odd_shop, as_if_huge, query
):
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = query(spark, odd_shop)
        assert result_df.select(spark_partition_id()).distinct().count() > 1
        expected = to_multiset(result_df)
        row_iterator = result_df.toLocalIterator()
        first_half = list(islice(row_iterator, expected.total() // 2))
        simulate_executor_loss(spark)
        assert to_multiset([*first_half, *row_iterator]) == expected
