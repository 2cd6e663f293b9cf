"""The package reaches the executors once, however many threads fit models at the same time."""

from __future__ import annotations

import time
from types import SimpleNamespace

from panelspark.operators.evaluation import run_parallel
from panelspark.session import ship_package


class SlowContext:
    """Stands in for a SparkContext, which refuses a second file of the same name."""

    def __init__(self):
        self.sent = []

    def addPyFile(self, path):
        time.sleep(0.05)
        self.sent.append(path)


def test_parallel_fits_ship_the_package_once():
    session = SimpleNamespace(sparkContext=SlowContext())
    run_parallel([lambda: ship_package(session)] * 8)
    assert len(session.sparkContext.sent) == 1
