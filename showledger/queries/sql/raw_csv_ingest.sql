SELECT * FROM raw_export
