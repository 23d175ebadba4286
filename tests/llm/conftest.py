import pytest


@pytest.fixture(autouse=True)
def separate_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
