-- Every person of the exports, by the id in the last brackets of their labels.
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
labels AS (
    SELECT reviewer AS label, hub, period, 'pnr_export' AS source FROM pnr_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM pnr_export m WHERE m.path = t.path)
    UNION ALL
    SELECT reviewer AS label, hub, period, 'code_pnr_export' AS source FROM code_pnr_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM code_pnr_export m WHERE m.path = t.path)
    UNION ALL
    SELECT query_author_1 AS label, hub, period, 'query_export' AS source FROM query_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM query_export m WHERE m.path = t.path)
    UNION ALL
    SELECT coder AS label, hub, period, 'hac_export' AS source FROM hac_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM hac_export m WHERE m.path = t.path)
    UNION ALL
    SELECT coder AS label, hub, period, 'visit_export' AS source FROM visit_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM visit_export m WHERE m.path = t.path)
    UNION ALL
    SELECT coder AS label, hub, period, 'cmi_export' AS source FROM cmi_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM cmi_export m WHERE m.path = t.path)
    UNION ALL
    SELECT coder AS label, hub, period, 'prod_export' AS source FROM prod_export t
    WHERE exported_at = (SELECT max(m.exported_at) FROM prod_export m WHERE m.path = t.path)
    UNION ALL
    SELECT coder AS label, hub, period, 'code_listing' AS source FROM code_listing t
    WHERE exported_at = (SELECT max(m.exported_at) FROM code_listing m WHERE m.path = t.path)
    UNION ALL
    SELECT entity, hub, period, 'entry_cells' FROM entry_long WHERE entity_kind = 'cdr'
),
people AS (
    SELECT trim(split_part(split_part(label, '(', -1), ')', 1)) AS person_id, trim(regexp_extract(label, '\(([^)]*)\)', 1)) AS report_id,
        trim(split_part(label, '(', 1)) AS name, hub, period, split_part(period, '.', 1)::INT * 1000 + split_part(period, '.', 2)::INT AS period_no, source
    FROM labels WHERE strpos(label, '(') > 0 AND strpos(split_part(label, '(', -1), ')') > 0
)
SELECT person_id, min(name) AS name, count(DISTINCT name) AS names, count(DISTINCT hub) AS hubs, arg_min(period, period_no) AS first_period,
    arg_max(period, period_no) AS last_period, bool_and(source = 'query_export') AS query_only, min(report_id) FILTER (WHERE report_id <> person_id) AS misfiled_as,
    (SELECT count(DISTINCT b.person_id) FROM (SELECT DISTINCT person_id, report_id FROM people WHERE person_id <> '') a
        JOIN (SELECT DISTINCT person_id, report_id FROM people WHERE person_id <> '') b ON a.report_id = b.report_id AND a.person_id <> b.person_id
        WHERE a.person_id = p.person_id) AS merged_with
FROM people p WHERE person_id <> '' GROUP BY person_id
