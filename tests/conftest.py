import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from fraudscope.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app="fraudscope-tests")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    yield session
    session.stop()
