import pytest

from outskirts.session import create_local_session
from outskirts.workspace import scratch_scope
from tests import awkward_tables
from tests.helpers import ALL_SCHEMAS, sample_dir, write_tables

# Test inputs are tiny, so using only the C1 JIT compiler is faster than waiting for C2 optimization.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    return create_local_session(cores=8, memory="6g", settings=settings)


@pytest.fixture(autouse=True)
def tidy_workspace(request):
    if "spark" in request.fixturenames:
        with scratch_scope(request.getfixturevalue("spark")):
            yield
    else:
        yield


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    previous_values = []

    def set_conf(name, value):
        previous_values.append((name, spark.conf.get(name)))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(previous_values):
        spark.conf.set(name, value)


class TableFolders(dict):
    """Maps dataset names to directories, resolving the sample directory lazily."""

    def __missing__(self, name):
        return sample_dir({"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def table_dirs(spark, tmp_path_factory):
    """Return the input directories for the generated sample, edge-case and empty datasets."""
    return TableFolders(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
        ),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(ALL_SCHEMAS, ())
        ),
    )
