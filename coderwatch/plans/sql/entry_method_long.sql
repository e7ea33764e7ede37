-- One typed row per entity, method and file of the entry-method sheets.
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
)
SELECT * FROM entry_long
