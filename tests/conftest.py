import os
from pathlib import Path

import pytest

from orderloom.session import apply_defaults, build_session
from tests.support.shop import make_small_shop, write_shop_export
from tests.support.unruly import DirtyShopGenerator

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose unintended time zone dependencies.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", SESSION_SETTINGS)


@pytest.fixture
def spread_spark(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _get_export_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_export() -> str:
    return _get_export_path("sf0.001")


@pytest.fixture(scope="session")
def medium_export() -> str:
    return _get_export_path("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    return _get_export_path("sf0.1")


@pytest.fixture(scope="session")
def corner_export(tmp_path_factory) -> str:
    return write_shop_export(tmp_path_factory.mktemp("corner"), **make_small_shop())


@pytest.fixture(scope="session")
def unruly_tables() -> dict[str, list[dict]]:
    return DirtyShopGenerator(seed=7).tables()


@pytest.fixture(scope="session")
def unruly_export(tmp_path_factory, unruly_tables) -> str:
    return write_shop_export(tmp_path_factory.mktemp("unruly"), **unruly_tables)


@pytest.fixture(scope="session")
def unopened_export(tmp_path_factory) -> str:
    """Write an export with populated dimension tables but no orders or messages."""
    return write_shop_export(
        tmp_path_factory.mktemp("unopened"),
        **{**make_small_shop(), "shop_order": [], "order_item": []}
    )


@pytest.fixture
def export(tmp_path_factory):
    """Return a factory that writes the given tables as a new export."""
    return lambda **tables: write_shop_export(
        tmp_path_factory.mktemp("export"), **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
