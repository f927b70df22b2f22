SELECT file_id, record_no::INT AS record_no, len(fields)::INT AS field_count,
       CASE
           WHEN len(fields) < 12 THEN 'too_few_fields'
           WHEN len(fields) > 12 THEN 'too_many_fields'
           WHEN fields[8] IS NOT NULL
                AND try_cast(regexp_extract(fields[8], '^[+-]?[0-9]+$') AS INT) IS NULL
               THEN 'bad_year'
       END AS reason,
       fields[1] AS show_id
FROM csv_records
WHERE reason IS NOT NULL
