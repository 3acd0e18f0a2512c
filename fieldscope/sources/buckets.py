"""Tables of contracts stored by contract id, so that joins and groupings by contract need no shuffle of them."""

from __future__ import annotations

import uuid

from .tables import Tables

# The contract id's column in each table that nearly always has one.  Many timesheets name no contract: by its null id
# they would all fall into one bucket.
CONTRACT_KEYS = {"contracts": "id", "payment_plans": "opportunity_c", "qa_checks": "opportunity_name_c"}


def bucketed_by_contract(t: Tables, folder: str, buckets: int | None = None) -> Tables:
    """Store contracts, payment plans and QA checks in buckets by contract id; return the tables that read them.

    Each call writes to a folder of its own under ``folder`` and names its tables anew in the session's catalog, so
    readers of earlier ones are not disturbed.  There are as many ``buckets`` as shuffle partitions unless given: with
    fewer, Spark may prefer a shuffle for the sake of parallel tasks.
    """
    buckets = buckets or int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    run, stored = uuid.uuid4().hex, {}
    for name, key in CONTRACT_KEYS.items():
        table = f"{name}_by_contract_{run}"
        # One task a bucket writes one file; without this every task would write a file for every bucket.
        t.table(name).repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option(
            "path", f"{folder}/{run}/{name}").saveAsTable(table)
        stored[name] = t.spark.table(table)
    return t.with_tables(**stored)
