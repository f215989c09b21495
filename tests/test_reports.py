"""Check that reports on deduplicated warehouse measurements match reports on the raw records."""

from functools import partial

import pytest

from airloom.plans.network import Network
from airloom.plans.refresh import import_network
from airloom.reports import REPORTS, store_report
from airloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql
from tests.test_results import STATEMENTS

STATEMENTS_BY_NAME = {
    query.__name__: statement for query, statement in STATEMENTS.items()
}


def from_warehouse(name, spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    import_network(warehouse, Network.from_folder(spark, data_dir))
    return store_report(warehouse, name)


def _case(name):
    return pytest.param(
        name, marks=pytest.mark.result_of(partial(from_warehouse, name), "awkward")
    )


@pytest.mark.parametrize("name", [_case(name) for name in REPORTS])
def test_stored_report(result, name, data_sets):
    assert result.num_rows > 0
    if name in STATEMENTS_BY_NAME:
        assert_same_rows(
            result, run_sql(STATEMENTS_BY_NAME[name], data_sets["awkward"].folder)
        )
