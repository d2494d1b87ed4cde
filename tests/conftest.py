import os
from pathlib import Path

import pytest

from showtally.session import build_session
from tests.messy import generate_messy_tables
from tests.support import Chain


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    jvm_options = ["-XX:+UseParallelGC", "-Xmn384m", "-XX:ReservedCodeCacheSize=512m"]
    jvm_options.append(f"-Dderby.stream.error.file={base_dir / 'derby.log'}")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": " ".join(jvm_options),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # The sample dates span this zone's switch to daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory, which has one subdirectory per dataset size."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def chain(spark, tmp_path) -> Chain:
    return Chain(spark, tmp_path)


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> Chain:
    """Return a shared chain whose tables contain every kind of data quality issue. Tests must not add data to it."""
    return Chain(spark, tmp_path_factory.mktemp("messy")).land(
        **generate_messy_tables(seed=1)
    )
