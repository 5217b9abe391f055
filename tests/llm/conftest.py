import pytest


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small test inputs are still processed across multiple tasks."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
