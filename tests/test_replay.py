"""Replayed streams: order and size of the files, restarts of stateful queries, rejected messages."""

import pytest

import support
from claimwise.session import stateful_session
from claimwise.streaming import queries


@pytest.fixture(scope="module")
def root():
    return support.data_root("sf0.001")


def test_writing_state_needs_no_count_of_its_rows(spark):
    # RocksDB looks every written key up once more to keep that count.
    assert stateful_session(spark).conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
