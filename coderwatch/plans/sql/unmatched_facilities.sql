-- Facility names used by the reports that the facility lookup lacks.
WITH cur_pnr AS (
    SELECT DISTINCT t.*
    FROM pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM pnr_export m WHERE m.path = t.path)
),
cons AS (
    SELECT period, hub, path, row_no,
        CASE WHEN regexp_matches(reviewer, '\(([^)]*)\)') THEN trim(regexp_extract(reviewer, '\(([^)]*)\)', 1)) END AS coder_id,
        CASE WHEN trim(facility) = '---' THEN 'Total' ELSE trim(facility) END AS facility,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_dx(_|$)') THEN 'Dx' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_px(_|$)') THEN 'Px' END AS dx_px,
        coalesce(accepted, 0)::BIGINT AS accepted,
        coalesce(all_suggested, 0)::BIGINT AS all_suggested,
        coalesce(all_coded, 0)::BIGINT AS all_coded,
        coalesce(pct_precision / 100.0, 0.0) AS precision,
        coalesce(pct_recall / 100.0, 0.0) AS recall
    FROM cur_pnr
    WHERE trim(reviewer) IS DISTINCT FROM 'Grand Totals'
),
det AS (SELECT * FROM cons WHERE facility <> 'Total'),
cur_code AS (
    SELECT DISTINCT t.*
    FROM code_pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM code_pnr_export m WHERE m.path = t.path)
),
clean AS (
    SELECT period, hub, path, row_no,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END AS entity_kind,
        CASE WHEN CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END = 'cdr' THEN CASE WHEN regexp_matches(reviewer, '\(([^)]*)\)') THEN trim(regexp_extract(reviewer, '\(([^)]*)\)', 1)) END END AS coder_id,
        CASE WHEN CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END = 'fac' THEN trim(facility) END AS facility,
        CASE trim(split_part(code_label, ':', 1)) WHEN 'ICD Px' THEN 'Px' WHEN 'HCPCS Px' THEN 'CPT' ELSE trim(split_part(code_label, ':', 1)) END AS dx_px,
        CASE WHEN strpos(code_label, ':') > 0 THEN trim(split_part(substr(code_label, strpos(code_label, ':') + 1), '-', 1)) END AS code,
        all_suggested::BIGINT AS all_suggested,
        coalesce(accepted, 0)::BIGINT AS accepted,
        coalesce(all_coded, 0)::BIGINT AS all_coded
    FROM cur_code
    WHERE trim(code_label) IS DISTINCT FROM '---' AND all_suggested > 24
        AND trim(split_part(code_label, ':', 1)) IS DISTINCT FROM 'Admit Dx'
),
cur_query AS (
    SELECT DISTINCT t.*
    FROM query_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM query_export m WHERE m.path = t.path)
),
qlist AS (
    SELECT q.period, q.hub, q.path, q.row_no, CASE WHEN regexp_matches(q.query_author_1, '\(([^)]*)\)') THEN trim(regexp_extract(q.query_author_1, '\(([^)]*)\)', 1)) END AS coder_id, q.visit_id,
        trim(q.facility_1) AS facility, f.fac, f.grp, f.vol_pctle_2018,
        trim(split_part(q.queried_provider, '(', 1)) AS queried_provider,
        CASE WHEN strpos(q.queried_provider, '(') > 0 THEN trim(regexp_extract(q.queried_provider, '\(([^)]*)', 1)) END AS queried_md_id,
        trim(split_part(q.responding_provider, '(', 1)) AS responding_provider,
        CASE WHEN strpos(q.responding_provider, '(') > 0 THEN trim(regexp_extract(q.responding_provider, '\(([^)]*)', 1)) END AS resp_md_id,
        q.provider_response, q.soi_rom, q.soi_rom_1
    FROM cur_query q LEFT JOIN facilities f ON trim(q.facility_1) = f.facility
    WHERE coalesce(trim(q.visit_id), '') <> '' AND trim(q.provider_response) IS NOT NULL
        AND trim(q.provider_response) <> '' AND trim(q.provider_response) <> 'Withdrawn/Not Applicable'
),
cur_entry AS (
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
)
SELECT period, source, facility, count(*) AS n_rows
FROM (
    SELECT period, 'pnr' AS source, trim(facility) AS facility FROM det
    UNION ALL SELECT period, 'code_pnr', trim(facility) FROM clean WHERE entity_kind = 'fac'
    UNION ALL SELECT period, 'query', trim(facility) FROM qlist
    UNION ALL SELECT period, 'entry', trim(entity) FROM entry_counts WHERE entity_kind = 'fac'
) s
WHERE facility IS NOT NULL AND NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility = s.facility)
GROUP BY period, source, facility
