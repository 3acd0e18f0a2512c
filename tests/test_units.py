"""Managed units: names as typed find their unit, and what finds none is kept apart."""

import pytest

from fieldscope.operators import places, targets
from fieldscope.plans import catalog
from fieldscope.sources import schemas
from fieldscope.sources.tables import Tables
from fieldscope import jobs


def test_typed_names_find_their_unit(spark):
    units = spark.createDataFrame([("Uganda", "Mbale"), ("Kenya", "Mbale"), ("Uganda", "Gulu")], "country string, unit string")
    typed = ["Mbale", "Mbale Branch", "MBALE BRANCH ", " mbale", "Mbale  branch", "Branchville", None, "Gulu"]
    rows = spark.createDataFrame([(k, "Uganda", unit) for k, unit in enumerate(typed)], "k int, country string, unit string")
    got = [r["unit"] for r in places.in_managed_units(rows, units).orderBy("k").collect()]
    assert got == ["Mbale"] * 5 + [places.UNASSIGNED] * 2 + ["Gulu"]


def test_shares_must_match_their_recipients(spark, sf_tiny):
    with pytest.raises(ValueError):
        targets.reallocate_targets(Tables(spark, sf_tiny), ["X"], ["A", "B", "C", "D"], shares=(0.5, 0.3, 0.2))


def test_ancestry_of_a_long_chain(spark, tmp_path):
    # Made-up places: a chain of forty, a loop and a missing parent.
    chain = [(f"p{k}", f"p{k + 1}" if k < 39 else None) for k in range(40)]
    rows = [*chain, ("a", "b"), ("b", "a"), ("x", "gone")]
    names = schemas.LOCATIONS.fieldNames()
    locations = spark.createDataFrame([tuple({"id": i, "sector_c": s}.get(n) for n in names) for i, s in rows], schemas.LOCATIONS)
    got = {r["id"]: r for r in places.location_ancestry(Tables(spark, str(tmp_path)).with_tables(locations=locations)).collect()}
    assert got["p0"]["root_id"] == "p39" and got["p0"]["depth"] == 39
    assert got["a"]["cycle"] and got["x"]["broken"] and len(got) == len(rows)


def test_every_job_has_a_sql_name_and_only_named_ones_are_built(spark, sf_tiny):
    assert len(jobs.PUBLISHED) > 75
    built = []
    watched = {name: lambda s, d, job=job, name=name: (built.append(name), job(s, d))[1] for name, job in jobs.PUBLISHED.items()}
    got = catalog.query_jobs(spark, sf_tiny, watched, "SELECT count(*) AS n FROM hierarchy_bridge WHERE :c IS NULL OR country = :c", c="Kenya")
    assert built == ["hierarchy_bridge"] and got.first()["n"] > 0
