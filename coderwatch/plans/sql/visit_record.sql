-- One row per visit of the visit listing, the physician queries or the suggested codes.
WITH cur_visit AS (
    SELECT DISTINCT t.*
    FROM visit_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM visit_export m WHERE m.path = t.path)
),
filled_visits AS (
    SELECT *,
        last_value(coder IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_coder,
        last_value(financial_class IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_fc
    FROM cur_visit
),
vlist AS (
    SELECT v.period, v.hub, v.path, v.row_no, v.visit_id, CASE WHEN regexp_matches(v.f_coder, '\(([^)]*)\)') THEN trim(regexp_extract(v.f_coder, '\(([^)]*)\)', 1)) END AS coder_id, v.f_fc AS financial_class,
        CASE trim(split_part(v.pt_type, '/', 1)) WHEN 'I' THEN 'Ip' WHEN 'O' THEN 'Op' END AS ip_op,
        CASE WHEN strpos(v.pt_type, '/') > 0 THEN substr(v.pt_type, strpos(v.pt_type, '/') + 1) END AS ptype,
        f.facility, f.fac, v.disch_disposition,
        trim(split_part(v.prin_dx, '-', 1)) AS dx, trim(split_part(v.prin_proc, '-', 1)) AS px,
        v.los, v.disch_date, v.drg, v.soi_rom, v.wgt, v.alos, v.glos, v.drg_1, v.soi_rom_1, v.wgt_1, v.alos_1, v.glos_1
    FROM filled_visits v LEFT JOIN facilities f ON v.hub = f.hub AND substr(v.visit_id, 1, 3) = f.fac
    WHERE coalesce(trim(v.visit_id), '') <> ''
),
cur_listing AS (
    SELECT DISTINCT t.*
    FROM code_listing t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM code_listing m WHERE m.path = t.path)
),
filled_listing AS (
    SELECT *, last_value(code_label IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS label
    FROM cur_listing
),
sug AS (
    SELECT period, hub, path, row_no, visit_id, CASE WHEN regexp_matches(coder, '\(([^)]*)\)') THEN trim(regexp_extract(coder, '\(([^)]*)\)', 1)) END AS coder_id, pt_type, action,
        CASE trim(split_part(label, ':', 1)) WHEN 'ICD Px' THEN 'Px' WHEN 'HCPCS Px' THEN 'CPT' ELSE trim(split_part(label, ':', 1)) END AS dx_px, CASE WHEN strpos(label, ':') > 0 THEN trim(split_part(substr(label, strpos(label, ':') + 1), '-', 1)) END AS code, disch_date
    FROM filled_listing
    WHERE coalesce(trim(visit_id), '') <> '' AND trim(split_part(label, ':', 1)) IS DISTINCT FROM 'Admit Dx'
),
cur_query AS (
    SELECT DISTINCT t.*
    FROM query_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM query_export m WHERE m.path = t.path)
),
first_line AS (
    SELECT period, hub, trim(visit_id) AS visit_id, coder_id, drg_1, soi_rom_1, los
    FROM vlist
    QUALIFY row_number() OVER (PARTITION BY period, hub, trim(visit_id) ORDER BY path, row_no) = 1
),
asked AS (
    SELECT period, hub, trim(visit_id) AS visit_id, count(*) AS queries, count(*) FILTER (WHERE coalesce(trim(provider_response), '') <> '') AS answered,
        count(*) FILTER (WHERE provider_response = 'Agreed') AS agreed
    FROM cur_query
    WHERE coalesce(trim(visit_id), '') <> '' AND trim(provider_response) IS DISTINCT FROM 'Withdrawn/Not Applicable'
    GROUP BY ALL
),
coded AS (
    SELECT period, hub, trim(visit_id) AS visit_id, min(coder_id) AS coder_id, count(*) AS suggested, count(*) FILTER (WHERE action = 'Accepted') AS accepted,
        count(*) FILTER (WHERE action <> 'Accepted') AS refused
    FROM sug GROUP BY ALL
),
every AS (
    SELECT period, hub, visit_id FROM first_line UNION SELECT period, hub, visit_id FROM asked UNION SELECT period, hub, visit_id FROM coded
)
SELECT e.period, e.hub, e.visit_id, v.visit_id IS NOT NULL AS listed, CASE WHEN v.visit_id IS NULL THEN c.coder_id ELSE v.coder_id END AS coder_id,
    (SELECT min(f.facility) FROM facilities f WHERE f.hub = e.hub AND f.fac = substr(e.visit_id, 1, 3)) AS facility, v.drg_1, v.soi_rom_1, v.los,
    coalesce(q.queries, 0) AS queries, coalesce(q.answered, 0) AS answered, coalesce(q.agreed, 0) AS agreed,
    coalesce(c.suggested, 0) AS suggested, coalesce(c.accepted, 0) AS accepted, coalesce(c.refused, 0) AS refused
FROM every e
LEFT JOIN first_line v ON e.period IS NOT DISTINCT FROM v.period AND e.hub IS NOT DISTINCT FROM v.hub AND e.visit_id = v.visit_id
LEFT JOIN asked q ON e.period IS NOT DISTINCT FROM q.period AND e.hub IS NOT DISTINCT FROM q.hub AND e.visit_id = q.visit_id
LEFT JOIN coded c ON e.period IS NOT DISTINCT FROM c.period AND e.hub IS NOT DISTINCT FROM c.hub AND e.visit_id = c.visit_id
