"""Engagement, recommendation and catalogue queries equal their reference SQL."""

from __future__ import annotations

import pytest

from compare import diff
from tunestack.plans import erasure, queries
from tunestack.plans.engagement_sql import ENGAGEMENT_SQL


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
@pytest.mark.parametrize("name", sorted(ENGAGEMENT_SQL))
def test_equals_reference(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    query = erasure.erase_listener if name == "erase_listener" else getattr(queries, name)
    assert diff(query(spark, root), root, ENGAGEMENT_SQL[name]) is None
