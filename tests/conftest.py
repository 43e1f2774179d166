import itertools
import os

import pytest
from hypothesis import HealthCheck, settings

from tests.samples import write_sources
from tests.support import LARGE_SCALE_CONF
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose time-zone-dependent code."""
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["small", "huge"])
def any_size(request, configure):
    """Run a test twice: with the default config, then forcing the code paths for large tables and skewed keys."""
    configure(LARGE_SCALE_CONF if request.param == "huge" else {})


@pytest.fixture
def sources_of(spark, tmp_path):
    """Return a function that writes tables to a new source directory."""
    counter = itertools.count()
    return lambda **tables: write_sources(
        spark, tmp_path / f"sources-{next(counter)}", **tables
    )
