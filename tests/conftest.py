import datetime as dt
import os

import pytest

from schoolpulse.session import build_session
from schoolpulse.sources import schemas


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def utc(*args):
    return dt.datetime(*args)


def table(spark, name, rows):
    """A DataFrame of one raw table built from dicts; absent columns are NULL."""
    schema = schemas.TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
