"""Check that every query with an exact result matches its reference SQL."""

import pytest

from tests.defined_queries import QUERIES, REPORT_QUERIES, END_TO_END_QUERIES

CASES = [
    *[("odd", definition) for definition in END_TO_END_QUERIES | REPORT_QUERIES],
    *[("usual", definition) for definition in QUERIES],
    *[("empty", definition) for definition in END_TO_END_QUERIES | REPORT_QUERIES],
]


@pytest.mark.parametrize(("shop", "definition"), CASES)
def test_query_matches_reference_sql(comparisons, shop, definition):
    comparisons[shop, definition].result()
