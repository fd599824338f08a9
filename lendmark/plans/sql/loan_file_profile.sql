SELECT object_key, o.n_bytes, header IS NOT NULL AS readable, len(header)::INT AS n_columns, n_rows,
    if(len(lacking) = 0, '', array_to_string(lacking, ',')) AS missing
FROM csv_outlines o JOIN landed_file_catalog USING (object_key)
WHERE feed = 'loans'
