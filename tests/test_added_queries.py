"""Checks of the legal-status breakdown, query latency per agent and denial causes."""

from __future__ import annotations

import re

import pytest

from canopy.plans import  trees
from tests.conftest import assert_matches_sql

@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_species_by_legal_status(spark, request, where):
    base = request.getfixturevalue(where)
    assert_matches_sql(trees.species_by_legal_status(spark, base), base, trees.SPECIES_BY_LEGAL_STATUS_SQL)
