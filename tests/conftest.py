import contextlib

import pytest

pytest.register_assert_rewrite("tests.support")

from lakeferry.session import build_session
from lakeferry.sources.catalog import Catalog
from tests import awkward_inventory
from tests.support import get_sample_inventory_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def any_inventory(request, tmp_path_factory):
    """Return the path to the sample, edge-case (ties, nulls, unusual text) or empty inventory."""
    if request.param == "sample":
        return get_sample_inventory_dir("sf0.01")
    folder = tmp_path_factory.mktemp(request.param)
    awkward_inventory.write(folder, rows=0 if request.param == "empty" else 300)
    return str(folder)


@pytest.fixture
def catalog(spark):
    """Return an empty catalog with isolated databases and storage."""
    return Catalog.for_rehearsal(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with contextlib.ExitStack() as stack:

        def override_settings(settings):
            for key, value in settings.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield override_settings
