import pytest

from tripmart.session import setting


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since task overhead dominates multi-stage jobs on small tables."""
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield
