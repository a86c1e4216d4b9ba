"""Repeated keys fail a job, wherever they stand, and empty inputs keep their totals."""

import pytest

from gridscore.plans import reports
from gridscore.plans.inputs import Inputs
from gridscore.sources.schemas import TABLE_SCHEMAS
from gridscore.sources.tables import read_table


def with_changed(spark, folder, scratch, **changed):
    """A copy of the tables' folder with some of them replaced."""
    for name in TABLE_SCHEMAS:
        changed.get(name, read_table(spark, folder, name)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_a_repeated_key_out_of_scope_fails(spark, folders, scratch):
    solar = read_table(spark, folders["sf0.001"], "solar_stats")
    # Made up: a country that has no factors.
    twice = solar.limit(1).selectExpr("'Nowhere' AS country", "* EXCEPT (country)")
    folder = with_changed(spark, folders["sf0.001"], scratch, solar_stats=solar.union(twice).union(twice))
    with pytest.raises(Exception, match="held by more than one row"):
        Inputs(spark, folder).profile.collect()


def test_a_repeated_alias_fails_even_in_a_used_session(spark, folders, scratch):
    Inputs(spark, folders["sf0.001"]).aliases.count()
    aliases = read_table(spark, folders["sf0.001"], "country_aliases")
    folder = with_changed(spark, folders["sf0.001"], scratch, country_aliases=aliases.union(aliases))
    with pytest.raises(ValueError, match="more than once"):
        Inputs(spark, folder).profile.collect()


def test_summary_of_no_suppliers_has_its_total(spark, folders, scratch):
    none = read_table(spark, folders["sf0.001"], "energy_surveys").where("false")
    folder = with_changed(spark, folders["sf0.001"], scratch, energy_surveys=none)
    assert [tuple(r) for r in reports.country_emission_summary(spark, folder).collect()] == [(None, 0, None, None, None, None)]
