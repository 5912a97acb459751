import pytest

from riskweir.llm import joins
from riskweir.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins (small corpus) and once with shuffle joins and salting (large corpus)."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "LANE_ROWS", 3)
