"""Numbers and times from feed texts, with values that no feed should hold."""

from __future__ import annotations

from candlewick.functions.expressions import millis_to_time, text_to_double


def test_only_plain_numbers_parse(spark):
    texts = {"12": 12.0, " -1.5e3 ": -1500.0, ".5": 0.5, "7.": 7.0, "12d": None, "1f": None, "NaN": None, "": None, "n/a": None, "1,5": None, "1.7976931348623157E308": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", text_to_double("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == {**texts, None: None}


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(0.0,), (1e17,), (1e30,), (-1e15,), (float("nan"),), (None,)], "ms double")
    found = [r.t for r in rows.select(millis_to_time("ms").cast("string").alias("t")).collect()]
    assert found == ["1970-01-01 00:00:00", None, None, None, None, None]
