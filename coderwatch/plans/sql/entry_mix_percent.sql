-- Per-row entry mix as percentages of all four classes, rounded half to even.
WITH cur_entry AS (
    SELECT DISTINCT t.*
    FROM entry_cells t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM entry_cells m WHERE m.path = t.path)
),
hdr_cells AS (
    SELECT path, unnest(cells) AS raw, generate_subscripts(cells, 1) - 1 AS pos
    FROM cur_entry WHERE row_no = 11
),
hdr AS (
    SELECT path, pos,
        CASE WHEN dup > 0 THEN m || '__' || dup::VARCHAR ELSE m END AS method
    FROM (
        SELECT path, pos, trim(raw) AS m,
            row_number() OVER (PARTITION BY path, trim(raw) ORDER BY pos) - 1 AS dup
        FROM hdr_cells WHERE pos >= 1 AND trim(raw) <> ''
    )
),
entry_rows AS (
    SELECT * FROM cur_entry
    WHERE row_no >= 13 AND coalesce(trim(cells[1]), '') NOT IN ('', 'Totals', 'Total', 'Coder', 'Last Reviewer/Coder', 'Entry Method')
),
entry_long AS (
    SELECT e.period, e.hub, e.path, e.row_no, CASE WHEN regexp_matches(regexp_extract(e.path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(e.path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op, CASE WHEN regexp_matches(regexp_extract(e.path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_dx(_|$)') THEN 'Dx' WHEN regexp_matches(regexp_extract(e.path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_px(_|$)') THEN 'Px' END AS dx_px,
        CASE WHEN regexp_matches(regexp_extract(e.path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(e.path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END AS entity_kind, trim(e.cells[1]) AS entity, h.method,
        replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(h.method, '[ /]', '.', 'g'), '[()]', '', 'g'), '(Ana|Ane|CRS|Drc)', 'MAN.\1', 'g'), '(Ann|Aut|Codes|Doc|Evi|Und|Val)', 'CAC.\1', 'g'), '(Wor)', 'CDI.\1', 'g'), '(Int|REC|Tra)', 'OTH.\1', 'g'), 'CAC.Annot.MAN.', 'CAC.Annot.'), 'Doc.CAC.Evi', 'Doc.Evi') AS method_name,
        CASE WHEN regexp_matches(trim(e.cells[h.pos + 1]), '^[+-]?[0-9]+$') THEN trim(e.cells[h.pos + 1])::BIGINT END AS method_count
    FROM entry_rows e JOIN hdr h ON e.path = h.path
),
entry_counts AS (
    SELECT period, hub, path, row_no, ip_op, dx_px, entity_kind, entity,
        sum(CASE WHEN lower(method_name) LIKE '%cac%' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS cac,
        sum(CASE WHEN lower(method_name) LIKE '%cdi%' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS cdi,
        sum(CASE WHEN lower(method_name) LIKE '%man%' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS man,
        sum(CASE WHEN lower(method_name) LIKE '%oth%' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS oth,
        sum(CASE WHEN method_name = 'MAN.CRS.S' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS crs_s,
        sum(CASE WHEN method_name = 'MAN.Drct.Code.S' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS drct_code_s,
        sum(CASE WHEN method_name LIKE '%Evi%' THEN coalesce(method_count, 0) ELSE 0 END)::BIGINT AS evidence
    FROM entry_long
    GROUP BY period, hub, path, row_no, ip_op, dx_px, entity_kind, entity
),
entry_mix AS (
    SELECT period, hub, path, row_no, ip_op, dx_px, entity_kind,
        CASE WHEN entity_kind = 'cdr' THEN CASE WHEN regexp_matches(entity, '\(([^)]*)\)') THEN trim(regexp_extract(entity, '\(([^)]*)\)', 1)) END ELSE entity END AS entity,
        tot_codes, (CASE WHEN (tot_codes) <> 0 THEN (CASE WHEN 2 * (((cac)::BIGINT * 10000) % ((tot_codes)::BIGINT)) > ((tot_codes)::BIGINT) THEN (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + 1 WHEN 2 * (((cac)::BIGINT * 10000) % ((tot_codes)::BIGINT)) = ((tot_codes)::BIGINT) THEN (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) % 2 ELSE (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) END) / 100.0 END) AS cac_pct, (CASE WHEN (tot_codes) <> 0 THEN (CASE WHEN 2 * (((cdi)::BIGINT * 10000) % ((tot_codes)::BIGINT)) > ((tot_codes)::BIGINT) THEN (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + 1 WHEN 2 * (((cdi)::BIGINT * 10000) % ((tot_codes)::BIGINT)) = ((tot_codes)::BIGINT) THEN (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) % 2 ELSE (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) END) / 100.0 END) AS cdi_pct,
        (CASE WHEN (tot_codes) <> 0 THEN (CASE WHEN 2 * (((man)::BIGINT * 10000) % ((tot_codes)::BIGINT)) > ((tot_codes)::BIGINT) THEN (((man)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + 1 WHEN 2 * (((man)::BIGINT * 10000) % ((tot_codes)::BIGINT)) = ((tot_codes)::BIGINT) THEN (((man)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + (((man)::BIGINT * 10000) // ((tot_codes)::BIGINT)) % 2 ELSE (((man)::BIGINT * 10000) // ((tot_codes)::BIGINT)) END) / 100.0 END) AS man_pct, (CASE WHEN (tot_codes) <> 0 THEN (CASE WHEN 2 * (((oth)::BIGINT * 10000) % ((tot_codes)::BIGINT)) > ((tot_codes)::BIGINT) THEN (((oth)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + 1 WHEN 2 * (((oth)::BIGINT * 10000) % ((tot_codes)::BIGINT)) = ((tot_codes)::BIGINT) THEN (((oth)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + (((oth)::BIGINT * 10000) // ((tot_codes)::BIGINT)) % 2 ELSE (((oth)::BIGINT * 10000) // ((tot_codes)::BIGINT)) END) / 100.0 END) AS oth_pct,
        crs_s + drct_code_s AS man_auto, (CASE WHEN (man) <> 0 THEN (CASE WHEN 2 * (((crs_s + drct_code_s)::BIGINT * 10000) % ((man)::BIGINT)) > ((man)::BIGINT) THEN (((crs_s + drct_code_s)::BIGINT * 10000) // ((man)::BIGINT)) + 1 WHEN 2 * (((crs_s + drct_code_s)::BIGINT * 10000) % ((man)::BIGINT)) = ((man)::BIGINT) THEN (((crs_s + drct_code_s)::BIGINT * 10000) // ((man)::BIGINT)) + (((crs_s + drct_code_s)::BIGINT * 10000) // ((man)::BIGINT)) % 2 ELSE (((crs_s + drct_code_s)::BIGINT * 10000) // ((man)::BIGINT)) END) / 100.0 END) AS man_auto_pct,
        round_even((CASE WHEN (tot_codes) <> 0 THEN (CASE WHEN 2 * (((cac)::BIGINT * 10000) % ((tot_codes)::BIGINT)) > ((tot_codes)::BIGINT) THEN (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + 1 WHEN 2 * (((cac)::BIGINT * 10000) % ((tot_codes)::BIGINT)) = ((tot_codes)::BIGINT) THEN (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) % 2 ELSE (((cac)::BIGINT * 10000) // ((tot_codes)::BIGINT)) END) / 100.0 END) + (CASE WHEN (tot_codes) <> 0 THEN (CASE WHEN 2 * (((cdi)::BIGINT * 10000) % ((tot_codes)::BIGINT)) > ((tot_codes)::BIGINT) THEN (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + 1 WHEN 2 * (((cdi)::BIGINT * 10000) % ((tot_codes)::BIGINT)) = ((tot_codes)::BIGINT) THEN (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) + (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) % 2 ELSE (((cdi)::BIGINT * 10000) // ((tot_codes)::BIGINT)) END) / 100.0 END), 2) AS cac_cdi_pct
    FROM (SELECT *, cac + cdi + man + oth AS tot_codes FROM entry_counts)
)
SELECT * FROM entry_mix
