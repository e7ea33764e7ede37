"""Label parsers and classification rules on printed labels, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coderwatch.functions import labels
from coderwatch.functions.arith import mean_2dp, pct
from coderwatch.plans.entry import method_class_name


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first().v


@pytest.mark.parametrize("label, expected", [
    ("Doe, J (jd1)", "jd1"),
    ("---", None),
    ("Doe (Jo) (jd1)", "Jo"),
    ("  Müller, Ä ( ma01 )  ", "ma01"),
    ("Open (paren", None),
    (None, None),
])
def test_coder_id(spark, label, expected):
    assert one(spark, label, labels.coder_id) == expected


@pytest.mark.parametrize("label, expected", [
    ("Dx: I10-Hypertension", ("Dx", "I10")),
    ("HCPCS Px: 99283-Visit", ("CPT", "99283")),
    ("ICD Px: 0DT70ZZ-Resection", ("Px", "0DT70ZZ")),
    ("Admit Dx: R07.9-Pain", ("Admit Dx", "R07.9")),
    ("Dx:  E11.9 -Diabetes - type 2", ("Dx", "E11.9")),
    ("no colon here", ("no colon here", None)),
])
def test_code_label(spark, label, expected):
    def both(c):
        t, code = labels.code_label_parts(c)
        return F.struct(labels.code_type(t).alias("t"), code.alias("c"))
    v = one(spark, label, both)
    assert (v.t, v.c) == expected


@pytest.mark.parametrize("label, drg, grouper", [
    ("194-Heart failure (APR v35)", "194", "APRDRG"),
    ("291-Heart failure (Tricare)", "291", "MSDRG"),
    ("009-Support (ECMO) (APR v35)", "009", "APRDRG"),
    ("100-Other (XYZ)", "100", "XYZ"),
    ("470-Joint (tri-care)", "470", "MSDRG"),
    ("470-Joint (MS v35)", "470", "MSDRG"),
    ("870-Sepsis (Medicare)", "870", "MSDRG"),
    ("123-No grouper", "123", None),
])
def test_drg_label_and_grouper(spark, label, drg, grouper):
    def both(c):
        d, g = labels.drg_label_parts(c)
        return F.struct(d.alias("d"), labels.classify_grouper(g).alias("g"))
    v = one(spark, label, both)
    assert (v.d, v.g) == (drg, grouper)
    assert one(spark, drg, labels.to_int) == int(drg)


def test_case_mix_grouper_has_no_ecmo_rule(spark):
    assert one(spark, "ECMO", lambda c: labels.classify_grouper(c, ecmo_is_apr=False)) == "ECMO"


@pytest.mark.parametrize("method, expected", [
    ("CRS (S)", "MAN.CRS.S"),
    ("Drct Code (S)", "MAN.Drct.Code.S"),
    ("Annot CRS", "CAC.Annot.CRS"),
    ("Doc Evid", "CAC.Doc.Evid"),
    ("Working", "CDI.Working"),
    ("Interface", "OTH.Interface"),
    ("Anatomy View", "MAN.Anatomy.View"),
    ("Codes Accepted", "CAC.Codes.Accepted"),
    ("REC Import", "OTH.REC.Import"),
    ("Undo/Accept", "CAC.Undo.Accept"),
])
def test_method_class_name(spark, method, expected):
    assert one(spark, method, method_class_name) == expected


def test_soi_rom_and_patient_type(spark):
    df = spark.createDataFrame([("3/2", "I/SURG"), ("x/1", "O"), (None, None)], "s string, p string")
    soi, rom = labels.soi_rom_parts("s")
    ip, sub = labels.patient_type("p")
    got = df.select(soi.alias("soi"), rom.alias("rom"), ip.alias("ip"), sub.alias("sub")).collect()
    assert [tuple(r) for r in got] == [(3, 2, "Ip", "SURG"), (None, 1, "Op", None), (None, None, None, None)]


def test_period_order_reads_two_integers(spark):
    df = spark.createDataFrame([("2018.10",), ("2018.4",), ("2018.1",), ("2017.4",)], "p string")
    order = [r.p for r in df.orderBy(labels.period_order("p")).collect()]
    assert order == ["2017.4", "2018.1", "2018.4", "2018.10"]
    prev = [r.v for r in df.select(labels.previous_quarter("p").alias("v")).collect()]
    assert prev == ["2018.9", "2018.3", "2017.4", "2017.3"]


def test_path_tags(spark):
    df = spark.createDataFrame([("2018.1_3_CAC007_op_px_fac.xlsx",), ("2018.1_12_IP004.xlsx",)], "path string")
    got = df.select(labels.report_name("path").alias("r"), labels.ip_op_tag("path").alias("i"),
                    labels.dx_px_tag("path").alias("d"), labels.entity_kind_tag("path").alias("k")).collect()
    assert [tuple(r) for r in got] == [("CAC007_op_px_fac", "Op", "Px", "fac"), ("IP004", None, None, None)]


def test_pct_rounds_true_ties_half_to_even(spark):
    # 2423 / 4000 = 60.575 % exactly: a tie the float quotient may land on either side of
    rows = [(2423, 4000), (1, 32), (3, 32), (1, 0), (0, 7), (2, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r.v for r in df.select(pct("a", "b").alias("v")).collect()]
    assert got == [60.58, 3.12, 9.38, None, 0.0, 66.67]


def test_mean_2dp_is_exact_and_strict(spark):
    df = spark.createDataFrame([("a", 60.57), ("a", 60.58), ("b", 1.0), ("b", None)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_2dp("v").alias("m")).collect()}
    assert got == {"a": 60.58, "b": None}
