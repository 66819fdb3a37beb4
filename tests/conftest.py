import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from halfstar.session import build_session
from tests.made_up_tables import make_edge_case_rows, write_tables

# Each example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Test tables are tiny, so favour fast JVM startup over JIT optimisation.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    ),
    "spark.sql.maxMetadataStringLength": "2000",
    # A large UTC offset exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    """A session that mimics large-table plans by disabling auto-broadcast and AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
