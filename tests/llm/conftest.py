import pytest
from hypothesis import HealthCheck, settings

from feedgate.llm import components, frames
from feedgate.operators import skew

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with default settings, then with broadcast joins disabled and a low hot-key threshold."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate DataFrame materialized during a test."""
    plans, materialize = [], frames.materialize

    def materialize_spy(df, scratch):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, scratch)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    return plans
