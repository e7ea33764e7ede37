-- One cleaned row per answered physician query.
WITH cur_query AS (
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
)
SELECT * FROM qlist
