WITH {{requests}}
SELECT run_id, archive_hour, strftime(archive_hour, '%Y-%m-%d-%-H') || '.json.gz' AS file_name
FROM requests
