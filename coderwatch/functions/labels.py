"""Parsers for the printed labels of the exports.

All are native Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAREN = r"\(([^)]*)\)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def coder_id(label) -> Column:
    """Trimmed text between the first '(' and the next ')'; NULL without such a pair.

    'Doe, J (jd1)' gives 'jd1'; 'Doe (Jo) (jd1)' gives 'Jo'; '---' gives NULL.
    """
    lab = _c(label)
    return F.when(lab.rlike(_PAREN), F.trim(F.regexp_extract(lab, _PAREN, 1)))


def split_provider(label) -> tuple[Column, Column]:
    """'Name MD (id)' -> (trimmed name before the first '(', trimmed id up to the next ')')."""
    lab = _c(label)
    has_paren = F.instr(lab, "(") > 0
    name = F.trim(F.substring_index(lab, "(", 1))
    md_id = F.when(has_paren, F.trim(F.regexp_extract(lab, r"\(([^)]*)", 1)))
    return name, md_id


def code_type(raw_type) -> Column:
    """Code type as used in the reports: 'ICD Px' -> 'Px', 'HCPCS Px' -> 'CPT', others unchanged."""
    t = _c(raw_type)
    return F.when(t == "ICD Px", F.lit("Px")).when(t == "HCPCS Px", F.lit("CPT")).otherwise(t)


def code_label_parts(label) -> tuple[Column, Column]:
    """'Type: CODE-Description' -> (type text before the first ':', code up to the first '-').

    The type is trimmed but not yet recoded (see ``code_type``); the code is trimmed
    and NULL when the label has no ':'.
    """
    lab = _c(label)
    raw_type = F.trim(F.substring_index(lab, ":", 1))
    rest = F.get(F.split(lab, ":", 2), 1)
    code = F.trim(F.substring_index(rest, "-", 1))
    return raw_type, code


def principal_code(text) -> Column:
    """'CODE-Description' -> trimmed 'CODE'."""
    return F.trim(F.substring_index(_c(text), "-", 1))


def patient_type(pt) -> tuple[Column, Column]:
    """'I/SUBTYPE' -> ('Ip', 'SUBTYPE'); 'O' -> ('Op', NULL)."""
    p = _c(pt)
    head = F.trim(F.substring_index(p, "/", 1))
    ip_op = F.when(head == "I", F.lit("Ip")).when(head == "O", F.lit("Op"))
    sub = F.get(F.split(p, "/", 2), 1)
    return ip_op, sub


def drg_label_parts(label) -> tuple[Column, Column]:
    """'nnn-Description (grouper)' -> (trimmed 'nnn', trimmed grouper text).

    The DRG is the text before the first '-' of the part before the first '('.
    The grouper is the text between the first '(' and the next ')', NULL without
    '('. A description that itself holds parentheses, such as '(ECMO)', is taken
    as the grouper; the grouper rules account for that.
    """
    lab = _c(label)
    drg = F.trim(F.substring_index(F.substring_index(lab, "(", 1), "-", 1))
    grouper_text = F.when(F.instr(lab, "(") > 0, F.trim(F.regexp_extract(lab, r"\(([^)]*)", 1)))
    return drg, grouper_text


def classify_grouper(text, ecmo_is_apr: bool = True) -> Column:
    """Grouping scheme of a grouper text; the first rule that matches wins.

    'ECMO' (visit listing only) or 'APR' -> 'APRDRG'; 'Medicare', 'MS' (case-sensitive)
    or 'tri' in any case -> 'MSDRG'; any other text is returned unchanged.
    """
    t = _c(text)
    apr = t.contains("APR")
    if ecmo_is_apr:
        apr = t.contains("ECMO") | apr
    ms = t.contains("Medicare") | t.contains("MS") | F.lower(t).contains("tri")
    return F.when(apr, F.lit("APRDRG")).when(ms, F.lit("MSDRG")).otherwise(t)


def soi_rom_parts(text) -> tuple[Column, Column]:
    """'3/2' -> (3, 2) as integers; text that is not an integer gives NULL."""
    s = _c(text)
    soi = to_int(F.get(F.split(s, "/", 2), 0))
    rom = to_int(F.get(F.split(s, "/", 2), 1))
    return soi, rom


def to_int(text) -> Column:
    """Trimmed text as an integer ('009' is 9); NULL when it is not one."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def to_long(text) -> Column:
    """Trimmed text as a long integer; NULL when it is not one."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def to_decimal_number(text) -> Column:
    """Printed text read as a plain decimal number; 'N/A', empty or other text gives NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))


def period_order(period) -> Column:
    """Sort key of a 'yyyy.q' (or 'yyyy.mm') period read as two integers: year * 100 + index.

    So '2018.10' follows '2018.4', and '2018.1' precedes both.
    """
    p = _c(period)
    year = F.get(F.split(p, r"\.", 2), 0).try_cast("int")
    idx = F.get(F.split(p, r"\.", 2), 1).try_cast("int")
    return year * 100 + idx


def previous_quarter(period) -> Column:
    """The calendar quarter before a 'yyyy.q' period, as text: '2018.1' -> '2017.4'."""
    p = _c(period)
    year = F.get(F.split(p, r"\.", 2), 0).try_cast("int")
    q = F.get(F.split(p, r"\.", 2), 1).try_cast("int")
    return F.when(q == 1, F.concat((year - 1).cast("string"), F.lit(".4"))).otherwise(
        F.concat(year.cast("string"), F.lit("."), (q - 1).cast("string"))
    )


def report_name(path) -> Column:
    """'2018.1_3_CAC001_ip_dx.xlsx' -> 'CAC001_ip_dx'."""
    return F.regexp_extract(_c(path), r"^[^_]*_[^_]*_(.*)\.xlsx$", 1)


def path_tag(path, tags: tuple[str, str], labels: tuple[str, str]) -> Column:
    """Map the variant tag in a report name to its label, e.g. ('ip', 'op') -> ('Ip', 'Op')."""
    name = report_name(path)
    a, b = tags
    la, lb = labels
    return F.when(name.rlike(f"_{a}(_|$)"), F.lit(la)).when(name.rlike(f"_{b}(_|$)"), F.lit(lb))


def ip_op_tag(path) -> Column:
    return path_tag(path, ("ip", "op"), ("Ip", "Op"))


def dx_px_tag(path) -> Column:
    return path_tag(path, ("dx", "px"), ("Dx", "Px"))


def entity_kind_tag(path) -> Column:
    return path_tag(path, ("cdr", "fac"), ("cdr", "fac"))
