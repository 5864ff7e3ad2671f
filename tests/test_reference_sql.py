"""Every job that has reference SQL, compared row for row on two table sets."""

from __future__ import annotations

import pytest
from oracle import compare

from vigil.plans import queries as Q
from vigil.plans.reference_sql import BY_QUERY


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    problems = compare(getattr(Q, name)(spark, folder), BY_QUERY[name], folder)
    assert not problems, "\n".join(problems)
