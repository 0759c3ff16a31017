"""Jobs leave behind what they do not need, so that they stay small on large tables."""

from __future__ import annotations

from failscope.plans import models


def test_failure_history_leaves_messages_behind(spark, sf0001):
    optimized = models._failure_history(spark, sf0001)._jdf.queryExecution().toString().split("== Optimized Logical Plan ==")[1]
    scans = [line for line in optimized.split("== Physical Plan ==")[1].splitlines() if "ReadSchema" in line]
    assert scans and not any("failure_message" in line for line in scans)
