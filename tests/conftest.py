"""Shared fixtures for the Spark session and test data directories."""

from pathlib import Path

import pytest

from matinee.session import create_local_session
from matinee.sources.schemas import SCHEMAS
from tests import odd_tables
from tests.support import get_sample_folder, write_rows


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return _write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return _write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )


def _write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
