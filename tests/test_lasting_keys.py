"""Keys once given stay, and new members follow the highest."""

from __future__ import annotations

from creasekit import jobs
from creasekit.plans import dims

MEMBERS = "dimension string, id long, member array<string>"


def test_ids_of_the_first_load_are_those_of_the_dimensions(spark, odd, scratch):
    keys = jobs.lasting_dimension_keys(spark, odd, scratch)
    star = jobs._star(spark, odd)
    members = dims.members({name: star.dims[name] for name in dims.NATURAL_KEYS})
    first = keys.where("first_load = 1").drop("first_load")
    assert first.exceptAll(members).isEmpty() and members.exceptAll(first).isEmpty()
    assert keys.groupBy("dimension", "id").count().where("count > 1").isEmpty()
    assert keys.groupBy("dimension", "member").count().where("count > 1").isEmpty()
    assert {r.first_load for r in keys.select("first_load").distinct().collect()} == {1, 2}
