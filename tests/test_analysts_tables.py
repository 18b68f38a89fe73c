"""Tests for household nights and species composition, using synthetic records and hand-computed results."""

from __future__ import annotations

from datetime import date

from nightcatch.analysis.nights import household_nights
from nightcatch.analysis.species import compute_species_composition
from nightcatch.forms import COLLECTION, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.sources.study import SITES_SCHEMA
from tests.support import make_df, records, values

SITES = [("1", "One", True), ("2", "Two", False)]


def catch(session_id, day="05-01", **overrides):
    defaults = {"mrccode": "1", "hhid": "h", "datasource": "1", "clocation": "2"}
    return (
        defaults
        | {"session_id": session_id, "dateofcollection": f"2026-{day}"}
        | overrides
    )


def test_household_nights_joins_collections_and_residents_without_fan_out(spark):
    def make_household(session_id, day, nets):
        return {
            "mrccode": "1",
            "hhid": "h",
            "session_id": session_id,
            "dateofobservation": day,
            "numhangbednets": nets,
        }

    collections = [
        *(catch("in", numfanoph=count) for count in ("2", "3", "-1", " 4")),
        catch(" ", clocation="1"),
        *(
            catch("x", **fields)
            for fields in (
                {"datasource": "2"},
                {"hhid": " "},
                {"mrccode": "01"},
                {"clocation": "3"},
            )
        ),
    ]
    mosquitoes = [
        {"session_id": session, "clocation": loc}
        for session, loc in (("in", "2"), ("in", "1"), (" ", "1"))
    ]
    persons = [{"session_id": "s", "obs_9_10am": code} for code in ("1.0", "3", None)]
    households = [
        make_household("s", "2026-05-01", "1"),
        make_household("s", "2026-05-01T20:00", "2"),
        make_household("empty", "2026-05-02", "-6"),
    ]
    rows_by_form = {
        COLLECTION: collections,
        MOSQUITO: mosquitoes,
        HOUSEHOLD: households,
        PERSON: persons,
    }
    silver_dfs = {
        form: records(spark, form, *rows) for form, rows in rows_by_form.items()
    }
    assert values(
        household_nights(silver_dfs, make_df(spark, SITES_SCHEMA, *SITES))
    ) == [
        ("1", "One", "h", date(2026, 5, 1), 5, 1, None, 0, 2, 3, 1),
        ("1", "One", "h", date(2026, 5, 2), None, None, None, None, None, 0, 0),
    ]


def test_species_composition_rolls_up_and_counts_empty_sessions(spark):
    collections = [
        catch("a"),
        catch("a", "04-30", mrccode="2"),
        catch("b", "06-01"),
        catch("c", mrccode="2"),
    ]
    collections += [
        catch("d", datasource="2"),
        catch(" "),
        catch("e", "02-30"),
        catch("f", mrccode="9"),
    ]
    species = {"a": ["1", "1.0", "2.5"], "b": ["1"], " ": ["1"], "f": ["1"]}
    mosquitoes = [
        {"session_id": session, "grossspecies": code}
        for session, codes in species.items()
        for code in codes
    ]
    silver_dfs = records(spark, COLLECTION, *collections), records(
        spark, MOSQUITO, *mosquitoes
    )
    actual = values(
        compute_species_composition(*silver_dfs, make_df(spark, SITES_SCHEMA, *SITES))
    )
    assert len(actual) == 10 * (3 + 6)
    assert [row[1:4] + row[5:] for row in actual if (row[0], row[4]) == ("hlc", 1)] == [
        ("month", "1", "2026-05", 1, 2, 2.0, 2 / 3),
        ("month", "1", "2026-06", 1, 1, 1.0, 1.0),
        ("month", "2", "2026-05", 1, 0, 0.0, None),
        ("site", "1", "", 2, 3, 1.5, 0.75),
        ("site", "2", "", 1, 0, 0.0, None),
        ("study", "", "", 3, 3, 1.0, 0.75),
    ]
