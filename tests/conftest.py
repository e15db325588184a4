import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def build_session(*args, **kwargs):
    from fleetstream.session import build_session as build
    return build(*args, **kwargs)


os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    # A zone with daylight saving shows that results do not depend on the
    # session time zone.
    session = build_session("fleetstream-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
