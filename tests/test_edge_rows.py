"""Rows that real tables rarely hold: huge amounts, self-parented accounts, empty tables, odd database keys."""

import re

from peerlens.operators import cleaning as C
from peerlens.operators.validation import activity_coverage
from peerlens.sources.tables import SCHEMAS, TABLE_NAMES, Sources


def _table(spark, name, *rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_amounts_with_large_exponents(spark):
    amounts = {1: ["1e20", "0.1"], 2: ["1e300"], 3: ["999999.9", "1000000.1", "x"], 4: [None]}
    rows = [{"payment_id": 9, "account_id": a, "subscription_amount": v, "currency": 0} for a, vs in amounts.items() for v in vs]
    found = {r.account_id: r.subscription_sum for r in C.subscription_totals(_table(spark, "subscriptions", *rows)).collect()}
    assert found == {1: 1e20, 2: 1e300, 3: 2e6, 4: 0.0}


def test_an_account_that_is_its_own_parent(spark):
    rows = [{"account_id": 7, "parent_id": 7, "verified": "1"}, {"account_id": 8, "parent_id": 7, "verified": "1"}]
    accounts = _table(spark, "accounts", *rows)
    assert {r.account_id: r.sub_user for r in C.clean_accounts(accounts).collect()} == {7: 2, 8: 0}
    assert {r.account_id: r.sub_user for r in C.child_count(accounts).collect()} == {7: 1, 8: 0}


def test_empty_activity_tables_are_reported(spark):
    src = Sources(**{n: _table(spark, n, *([{"kit_id": 1}] if n == "kits" else [])) for n in TABLE_NAMES})
    found = {r.table_name: tuple(r)[1:] for r in activity_coverage(src).collect()}
    assert found == {n: (1, 1, 0, 0) if n == "kits" else (0, 0, 0, 0) for n in TABLE_NAMES if n != "accounts"}
