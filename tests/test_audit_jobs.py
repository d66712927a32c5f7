"""The audit trail of a small made-up shop, row by row."""

from __future__ import annotations

from tests.shop import  ShopBuilder
from tidemark.config import TABLES
from tidemark.plans.mirror import ShopMirror
from tidemark.sources.feed import carried_values


def test_values_are_not_written_anew_for_each_column(spark):
    changes = ShopMirror(spark, ShopBuilder().write(spark)).delivered("customers")
    plan = carried_values(changes, TABLES["customers"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # the payload, and its numbers and instants as rewritten
