"""Reports for researching outliers, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coderwatch import kept
from coderwatch.plans.research import accepted_instead, code_outcomes, coder_directory, severity_given_drg


def test_lift_of_codes_accepted_instead(spark):
    # of ten made-up visits, four refuse x, five accept y and four do both
    rows = [("2018.1", 1, f"v{i}", "Dx", "x", "Deleted" if i < 4 else "Accepted") for i in range(10)]
    rows += [("2018.1", 1, f"v{i} ", "Dx", "y", "Accepted") for i in range(5)]
    rows += [rows[0], ("2018.1", 1, "v0", "Dx", None, "Accepted"), ("2018.1", 1, "v0", "Px", "y", None)]
    suggested = spark.createDataFrame(rows, "period string, hub int, visit_id string, dx_px string, code string, action string")
    found = [tuple(r) for r in accepted_instead(code_outcomes(suggested)).collect()]
    assert found == [("Dx", "x", "y", 4, 4, 5, pytest.approx(2.0))]


def test_severity_against_visits_of_the_same_drg(spark):
    apr = spark.createDataFrame(
        [("2018.1", 1, "v1", 5, 2, "01", "M"), ("2018.1", 1, "v2", 5, 4, "01", "M"), ("2018.1", 1, "v3", 5, 6, "01", "P"),
         ("2018.1", 1, "v4", 5, 8, "14", "M"), ("2018.1", 1, "v5", None, 8, "01", "M")],
        "period string, hub int, visit_id string, aprdrg int, soirom int, mdc string, med_proc string")
    listing = spark.createDataFrame([("2018.1", 1, f"v{i}", "b" if i == 3 else "a", None) for i in range(1, 6)],
                                    "period string, hub int, visit_id string, coder_id string, facility string")
    found = {(r["level"], r["entity"]): (r["visits"], r["expected"], r["difference"]) for r in severity_given_drg(apr, listing).collect()}
    assert found == {("coder", "a"): (2, 4.0, -1.0), ("coder", "b"): (1, 4.0, 2.0), ("facility", None): (3, 4.0, 0.0)}


def test_people_behind_nicknames(spark):
    labels = ["Doe (Jo) (jd1)", "Roe (Jo) (jr1)", "Roe, J (jr1)", "Poe (Jo) (Al) (pp1)", "Poe (Al) (pp1)", "Loe (Jo) (ll1)", "Loe (Al) (ll1)",
              "Nobody", "Empty ()", None]  # made-up names
    rows = spark.createDataFrame([(label, 1 + i % 2, "2018.10" if i % 2 else "2018.4", "query_export") for i, label in enumerate(labels)],
                                 "label string, hub int, period string, source string")
    found = {r["person_id"]: r for r in coder_directory(rows).collect()}
    assert {p: (r["misfiled_as"], r["merged_with"]) for p, r in found.items()} == {
        "jd1": ("Jo", 3), "jr1": ("Jo", 3), "pp1": ("Al", 3), "ll1": ("Al", 3)}
    assert (found["jr1"]["names"], found["jr1"]["first_period"], found["jr1"]["last_period"]) == (2, "2018.4", "2018.10")


def test_visit_records_are_kept_by_period(spark, sf0001, scratch):
    found = kept.visit_record(spark, sf0001, scratch)
    assert found.count() == found.select("period", "hub", "visit_id").distinct().count() > 0
    assert not {"mrn", "patient_name"} & set(found.columns)
    assert found.where(F.col("accepted") + F.col("refused") > F.col("suggested")).isEmpty()
