import pytest


@pytest.fixture
def many_tasks(configure):
    """Spread small inputs across multiple tasks and Arrow batches to mimic large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
