SELECT file_id, count(e.file_id) AS records,
       count(*) FILTER (trim(type, ' ') IN ('Movie', 'TV Show')) AS loaded_rows,
       count(DISTINCT nullif(trim(show_id, ' '), '')) FILTER (trim(type, ' ') IN ('Movie', 'TV Show'))
           AS distinct_ids
FROM title_files LEFT JOIN raw_export e USING (file_id)
GROUP BY file_id
