from concurrent.futures import ThreadPoolExecutor

import pytest

from termweave.operators import joins, selection
from termweave.operators.measured import BROADCAST_BYTES_CONF
from termweave.sources.paths import get_shared_folder
from tests.awkward_tables import write_tables
from tests.support import get_local_session


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def for_each_name(spark, request, outcomes):
    """Run a check concurrently for all selected ``name`` parameters on first use, then report this test's result.

    Queries on small tables are dominated by single-threaded planning, so this makes the suite several times faster.
    """

    def run(check):
        if request.function not in outcomes:
            get_shared_folder(spark)
            test_items = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [item.callspec.params["name"] for item in test_items]
            with ThreadPoolExecutor(6) as pool:
                outcomes[request.function] = {
                    name: pool.submit(check, name) for name in names
                }
        outcomes[request.function][request.node.callspec.params["name"]].result()

    return run


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small tables: no broadcasts, hot-key detection and multiple range partitions."""
    monkeypatch.setattr(joins, "PROBE_FRACTION", 0.5)
    monkeypatch.setattr(joins, "ROSTER_BLOCK", 2)
    monkeypatch.setattr(selection, "SORTED_OUTRIGHT", 0)
    configure(
        {
            BROADCAST_BYTES_CONF: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
