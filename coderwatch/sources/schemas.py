"""Declared schemas of the report exports and lookups.

Every export is landed as rows in print order with five provenance columns:
the file path ``{period}_{hub}_{report}.xlsx``, the 1-based line ``row_no``,
the hub, the period text ``yyyy.q`` and the export time. A file can be
exported again later (same path, later ``exported_at``) and that export then
replaces the earlier one.
"""

from __future__ import annotations

PROVENANCE = "path string, row_no bigint, hub int, period string, exported_at timestamp_ntz"

_DDL = {
    # CAC001: auto-suggested codes per coder x facility, with coder subtotals and a grand total
    "pnr_export": PROVENANCE + ", reviewer string, facility string, all_suggested bigint, accepted bigint,"
    " all_coded bigint, from_cac bigint, pct_precision double, pct_recall double",
    # CAC003: the same counts per coder or facility x code
    "code_pnr_export": PROVENANCE + ", reviewer string, facility string, code_label string,"
    " all_suggested bigint, accepted bigint, all_coded bigint, pct_precision double, pct_recall double",
    # CAC007: entry-method sheets as raw rows of cells; method columns vary by hub
    "entry_cells": PROVENANCE + ", cells array<string>",
    # CDI09d: physician queries
    "query_export": PROVENANCE + ", query_author string, facility string, visit_id string, mrn string,"
    " patient_name string, gender string, query_author_1 string, facility_1 string, queried_provider string,"
    " responding_provider string, provider_response string, soi_rom string, soi_rom_1 string,"
    " total_visits bigint, total_queries bigint, admit_date date",
    # IP003: hospital-acquired-condition summary per status x coder
    "hac_export": PROVENANCE + ", hac_status string, coder string, total_visits bigint, case_mix double,"
    " exp_reim double, avg_exp_reim double, case_mix_1 double, exp_reim_1 double, avg_exp_reim_1 double",
    # IP004: inpatient visit listing with group rows for coder and financial class
    "visit_export": PROVENANCE + ", coder string, financial_class string, visit_id string, mrn string,"
    " patient_name string, pt_type string, disch_disposition string, prin_dx string, prin_proc string,"
    " drg string, soi_rom string, drg_1 string, soi_rom_1 string, total_visits bigint, los bigint,"
    " admit_date date, disch_date date, wgt double, alos double, glos double, wgt_1 double,"
    " alos_1 double, glos_1 double",
    # IPPlus001: case mix per grouper x coder x financial class, numbers printed as text
    "cmi_export": PROVENANCE + ", grouper string, coder string, financial_class string, total_cases string,"
    " case_mix_index string, total_weight string, total_los string, avg_los string",
    # Prod016: coding time per coder
    "prod_export": PROVENANCE + ", coder string, hold_transactions bigint, coding_transactions bigint,"
    " visits_coded bigint, total_minutes double, minutes_per_visit double",
    # CAC008: each auto-suggested code on each visit, with a group row per code
    "code_listing": PROVENANCE + ", code_label string, visit_id string, coder string, mrn string,"
    " patient_name string, pt_type string, action string, total_codes bigint, admit_date date,"
    " disch_date date",
    # lookups
    "facilities": "facility string, fac string, grp string, vol_pctle_2018 string, name_internal string, hub int",
    "apr_weights": "aprdrg int, soi int, mdc string, med_proc string, war double, weight double",
    "code_ref": "code string, code_type string, description string, is_ccmcc boolean, is_chronic boolean,"
    " is_unspecified boolean",
}

EXPORT_TABLES = (
    "pnr_export",
    "code_pnr_export",
    "entry_cells",
    "query_export",
    "hac_export",
    "visit_export",
    "cmi_export",
    "prod_export",
    "code_listing",
)

LOOKUP_TABLES = ("facilities", "apr_weights", "code_ref")


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string, accepted by ``DataFrameReader.schema``."""
    return _DDL[name]
