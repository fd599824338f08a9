SELECT response_id, outcome, object_key, n_bytes / 1048576 AS size_mb, sha256, run_ok
FROM downloads
WHERE feed = 'loans'
