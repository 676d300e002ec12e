"""Tables that are rebuilt and published together, and repairs of stored tables."""

from __future__ import annotations

import pytest
from ledgerlake.operators import warehouse
from ledgerlake.plans.warehouse import  warehouse_rebuild


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_nothing_published(spark, scratch):
    with pytest.raises(FileNotFoundError):
        warehouse.published(spark, scratch)
