"""Compare each query that has a SQL equivalent against DuckDB, on regular and edge-case tables."""

import pkgutil
from importlib import import_module

import pytest

import tallycast.plans
from tests.support import assert_matches_sql, open_tables


def find_queries_with_sql() -> list:
    """Return (query, SQL) params for queries whose uppercased name is a constant in the sibling ``_sql`` module."""
    params = []
    for module in pkgutil.iter_modules(tallycast.plans.__path__, "tallycast.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            statements = vars(import_module(module.name))
            for name, query in vars(
                import_module(module.name.removesuffix("_sql"))
            ).items():
                if (
                    name.upper() in statements
                    and f"{getattr(query, '__module__', '')}_sql" == module.name
                ):
                    params.append(
                        pytest.param(query, statements[name.upper()], id=name)
                    )
    return params


def test_discovers_queries_with_reference_sql():
    assert len(find_queries_with_sql()) >= 54


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql())
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    path = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, path), open_tables(path), sql)
