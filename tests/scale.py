"""Helpers for exercising large-scale code paths with small inputs."""

from contextlib import contextmanager
from unittest import mock

from shopstrata.operators import skew
from shopstrata.session import settings_applied


@contextmanager
def treated_as_huge(spark):
    """Disable automatic broadcast joins and sample all rows to detect hot keys in small inputs."""
    no_broadcast = settings_applied(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, mock.patch.object(skew, "SAMPLE_FRACTION", 1.0):
        yield
