import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from shelfwatch import settings
from shelfwatch.session import build_session
from shelfwatch.sources.schemas import SCHEMAS

RUN_DATE = dt.date(2025, 1, 13)
INTERNAL_DOMAIN = "ops.example"
URL_PREFIX = "https://catalog.example/importedproducts/"


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="shelfwatch-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.sql.maxMetadataStringLength": "10000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    settings.configure(run_date=RUN_DATE, internal_domain=INTERNAL_DOMAIN, url_prefix=URL_PREFIX)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def make(spark, table, rows):
    """A DataFrame of ``table``'s declared schema; missing columns are NULL."""
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    data = [tuple(row.get(n) for n in names) for row in rows]
    return spark.createDataFrame(data, schema)


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)
