SELECT response_id, entity, outcome, object_key, n_bytes, sha256, run_ok
FROM downloads
WHERE feed = 'formation'
