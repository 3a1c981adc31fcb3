import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Create a separate session with few partitions and tiny Arrow batches, so small tables span several of each."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "20000")
    return session


@pytest.fixture(scope="package")
def no_broadcasts(spark):
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
