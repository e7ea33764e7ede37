"""Reports on small export rows built here, with hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coderwatch.plans import entry, pnr
from coderwatch.sources.schemas import ddl

T = dt.datetime(2018, 4, 2)
FAC = ddl("facilities")


def pnr_rows(spark, rows):
    """rows: (hub, variant, row_no, reviewer, facility, accepted, suggested, coded)."""
    out = []
    for hub, variant, row_no, rev, fac, acc, sug, cod in rows:
        path = f"2018.1_{hub}_CAC001_{variant}.xlsx"
        out.append((path, row_no, hub, "2018.1", T, rev, fac, sug, acc, cod, None,
                    100.0 * acc / sug if sug else None, 100.0 * acc / cod if cod else None))
    return spark.createDataFrame(out, ddl("pnr_export"))


@pytest.fixture
def example_a(spark):
    rows = [
        (1, "ip_dx", 1, "One, C (c1)", "North", 150, 200, 300),
        (1, "ip_dx", 2, "Two, C (c2)", "North", 100, 200, 125),
        (1, "ip_dx", 3, "Three, C (c3)", "North", 50, 100, 75),
        (1, "ip_dx", 4, "One, C (c1)", "South", 360, 400, 400),
        (1, "ip_dx", 5, "Four, C (c4)", "West", 10, 50, 100),
        (1, "ip_dx", 6, "One, C (c1)", "---", 510, 600, 700),
        (1, "ip_dx", 7, "Grand Totals", None, 670, 950, 1000),
    ]
    facilities = spark.createDataFrame([("North", "NOR", "g1", "large", None, 1), ("South", "SOU", "g1", "small", None, 1),
                                        ("West", "WES", "g2", "small", None, 1)], FAC)
    return pnr.consolidate_pnr(pnr_rows(spark, rows)), facilities


def test_facility_pnr_pools_and_floors(example_a):
    cons, facilities = example_a
    got = {r.facility: r for r in pnr.facility_pnr(cons, facilities).collect()}
    assert set(got) == {"North", "South"}
    n, s = got["North"], got["South"]
    assert n.fac_precision == pytest.approx(0.6) and n.fac_recall == pytest.approx(0.6)
    assert n.prcn_max_fac == pytest.approx(0.75) and n.prcn_sd_fac == pytest.approx(0.176777, abs=1e-6)
    assert s.fac_precision == pytest.approx(0.9) and s.prcn_sd_fac is None
    for r in (n, s):
        assert r.hub_precision == pytest.approx(0.705263, abs=1e-6) and r.hub_recall == pytest.approx(0.67)
        assert r.prcn_mean_all == pytest.approx(0.716667, abs=1e-6)
        assert r.prcn_sd_all == pytest.approx(0.173205, abs=1e-6)
        assert r.rcl_mean_all == pytest.approx(0.7)


def test_coder_pnr_and_lead_facility(example_a):
    cons, facilities = example_a
    lead = pnr.lead_facility(cons, facilities)
    c1 = [r for r in pnr.coder_pnr(cons, lead).collect() if r.coder_id == "c1"][0]
    assert c1.precision == pytest.approx(0.85) and c1.recall == pytest.approx(0.728571, abs=1e-6)
    assert c1.lead_facility == "South"
    l1 = [r for r in lead.collect() if r.coder_id == "c1"][0]
    assert l1.cde_prop == pytest.approx(0.571429, abs=1e-6) and l1.fac == "SOU"


def test_lead_facility_is_the_largest_row_not_total(spark):
    rows = [(1, "ip_dx", 1, "A (a1)", "North", 1, 1, 40), (1, "ip_px", 1, "A (a1)", "North", 1, 1, 35),
            (1, "ip_dx", 2, "A (a1)", "South", 1, 1, 50)]
    facilities = spark.createDataFrame([("North", "NOR", "g", None, None, 1), ("South", "SOU", "g", None, None, 1)], FAC)
    cons = pnr.consolidate_pnr(pnr_rows(spark, rows))
    row = pnr.lead_facility(cons, facilities).first()
    assert (row.facility, round(row.cde_prop, 6)) == ("South", 0.4)
    by_total = pnr.lead_facility(cons, facilities, by_total=True).first()
    assert (by_total.facility, round(by_total.cde_prop, 6)) == ("North", 0.6)


def test_lead_facility_zero_total_breaks_ties_by_name(spark):
    rows = [(1, "ip_dx", 1, "A (a1)", "Zeta", 0, 0, 0), (2, "ip_dx", 1, "A (a1)", "Alpha", 0, 0, 0)]
    facilities = spark.createDataFrame([], FAC)
    row = pnr.lead_facility(pnr.consolidate_pnr(pnr_rows(spark, rows)), facilities).first()
    assert (row.facility, row.cde_prop) == ("Alpha", None)


def entry_sheet(spark, hub, header, data):
    path = f"2018.1_{hub}_CAC007_ip_dx_cdr.xlsx"
    rows = [(path, i, hub, "2018.1", T, []) for i in range(1, 11)]
    cells = ["Entry Method"]
    for h in header:
        cells += [h, None]
    rows.append((path, 11, hub, "2018.1", T, cells))
    rows.append((path, 12, hub, "2018.1", T, [""] + ["Count", "%"] * len(header)))
    for i, (label, counts) in enumerate(data):
        c = [label]
        for n in counts:
            c += [str(n) if n is not None else "", "0.00%"]
        rows.append((path, 13 + i, hub, "2018.1", T, c))
    rows.append((path, 13 + len(data), hub, "2018.1", T, ["Totals"] + ["0", "0%"] * len(header)))
    return rows


def test_coder_entry_shares_divide_by_all_hub_total(spark):
    # hub 1: CAC 60, CDI 10, MAN 30 of which 15 re-keyed suggestions, OTH 5; hub 2: CAC 40, MAN 60, no CRS (S) column
    h1 = entry_sheet(spark, 1, ["Auto Suggest", "Working DX", "CRS (S)", "CRS", "Interface"],
                     [("Doe, J (jd1)", [60, 10, 15, 15, 5])])
    h2 = entry_sheet(spark, 2, ["Auto Suggest", "Anatomy View"], [("Doe, J (jd1)", [40, 60]), ("Roe, K (rk2)", [None, 3])])
    cur = spark.createDataFrame(h1 + h2, ddl("entry_cells"))
    got = {r.hub: r for r in entry.coder_entry(cur).where(F.col("coder_id") == "jd1").collect()}
    assert got[1].tot_codes == 200 and got[2].tot_codes == 200
    assert (got[1].cac_pct, got[1].cdi_pct, got[1].man_pct, got[1].man_auto_pct) == (0.3, 0.05, 0.15, 0.5)
    assert (got[2].cac_pct, got[2].cdi_pct, got[2].man_pct, got[2].man_auto_pct) == (0.2, 0.0, 0.3, 0.0)
    assert got[1].oth == 5 and got[2].crs_s == 0
    long = entry.entry_method_long(cur).where(F.col("entity") == "Roe, K (rk2)").collect()
    assert {r.method_name: r.method_count for r in long} == {"CAC.Auto.Suggest": None, "MAN.Anatomy.View": 3}


def test_repeated_header_name_gets_suffix(spark):
    cur = spark.createDataFrame(entry_sheet(spark, 1, ["CRS", "CRS"], [("A (a1)", [1, 2])]), ddl("entry_cells"))
    got = {r.method: r.method_count for r in entry.entry_method_long(cur).collect()}
    assert got == {"CRS": 1, "CRS__1": 2}


def apr_rows(spark, cells):
    """cells: (coder, med_proc, soi, rom, visits, war)."""
    apr, listing = [], []
    n = 0
    for coder, mp, soi, rom, k, war in cells:
        for _ in range(k):
            n += 1
            vid = f"V{n}"
            apr.append(("2018.1", 1, vid, 1, soi, rom, soi + rom if rom is not None else None, 1.0, 3.0, 3.0, "05", mp, war))
            listing.append(("2018.1", 1, vid, coder))
    a = spark.createDataFrame(apr, "period string, hub int, visit_id string, aprdrg int, soi int, rom int, soirom int,"
                                   " apr_rw double, apr_los double, apr_glos double, mdc string, med_proc string, war double")
    v = spark.createDataFrame(listing, "period string, hub int, visit_id string, coder_id string")
    return a, v
