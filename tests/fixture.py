"""A small hand-worked set of source tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from peerlens.sources.tables import SCHEMAS, Sources

T0 = dt.datetime(2020, 1, 1)


def hand_sources(spark: SparkSession) -> Sources:
    accounts = [
        (1, 0, "1", "1", "2", "26-100"),
        (2, 1, "1", "0", "1", "101-500"),
        (3, 2, "1", "0", "1", "101-500"),
        (4, 0, "1", "x", None, ""),
        (5, 1, "0", "1", "1", "1-25"),
        (6, None, "1", "1", "1", "26-100"),
        (7, 0, "1", "1.9", "1", "unknown"),
    ]
    wallets = [(1, 1, "10.25", "1"), (2, 2, "5", "0"), (3, 2, "6", "0"), (4, 4, "-3", "")]
    subscriptions = [(1, 1, "100.25", 0), (2, 1, "850", 1), (3, 1, "170", None), (4, 1, "-5", 0), (5, 2, "999", 0)]
    logins = [(1, "2024-05-11 11:24:30"), (2, "2024-06-10 00:00:00"), (4, "2024-06-09 00:00:00"),
              (4, "2024-06-10 11:24:31")]
    invitations = [(1, 1, "1", "0"), (2, 1, "2", None), (3, 2, "1", "2"), (4, 3, "1", "2"), (5, 4, "2", "0")]
    kits = [(1, 1), (2, 2), (3, 5)]
    postings = [(1, 2), (2, 3), (3, 4), (4, 6)]

    def frame(name, rows, extra):
        schema = SCHEMAS[name]
        full = [tuple(r) + extra for r in rows]
        return spark.createDataFrame(full, schema)

    return Sources(
        accounts=frame("accounts", accounts, ("Acme", T0)),
        wallets=frame("wallets", wallets, (T0,)),
        subscriptions=frame("subscriptions", subscriptions, (T0,)),
        logins=frame("logins", logins, ()),
        invitations=frame("invitations", invitations, (T0,)),
        kits=frame("kits", kits, ("kit", T0)),
        postings=frame("postings", postings, ("job", T0)),
    )
