"""Deliveries of a table in several files, numbered without moving the documents."""

from __future__ import annotations

from creasekit.operators.places import with_place
from creasekit.plans import clean
from docs import made_up_raw


def test_documents_are_numbered_where_they_lie(spark, scratch, monkeypatch):
    made_up_raw(spark, {"2030": 6, "2031": 6}).repartition(4).write.parquet(f"{scratch}/docs")
    raw = with_place(spark.read.parquet(f"{scratch}/docs"))
    numbers = clean.match_numbers(raw)
    whole = clean.deliveries(raw, numbers)
    expected = whole.orderBy("delivery_id").collect()
    assert [r.delivery_id for r in expected] == list(range(1, len(expected) + 1))
    assert len({r.match_id for r in expected}) == 12

    monkeypatch.setattr(clean, "GROUP_ROWS", 5)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = clean.deliveries(raw, numbers)
        plan = parts._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "Union" in plan
        assert parts.orderBy("delivery_id").collect() == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_balls_do_not_carry_the_balls_beside_them(spark):
    balls = clean.explode_balls(made_up_raw(spark, {"2030": 1}), ["stg_file_name"])
    last_step = balls._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "rows_earlier" in last_step and "deliveries" not in last_step
