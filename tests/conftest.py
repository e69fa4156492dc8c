import pytest

from phreatic import Workspace, build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one that is far from both
        # UTC and the registry's time zone and has different DST transition dates.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    """Return the workspace used by the ``run`` fixture, for inspecting job output."""
    return Workspace(spark, str(tmp_path / "data"), str(tmp_path / "out"))


@pytest.fixture
def given(spark, tmp_path):
    """Write the input tables of a test: ``given(readings=[...], locations=[...])``."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the ``given`` tables in the test's ``workspace``."""
    return lambda job, **options: job(
        spark, str(tmp_path / "data"), str(tmp_path / "out"), **options
    )
