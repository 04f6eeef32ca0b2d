SELECT * FROM batch_manifests
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY sent_at DESC, expected_rows DESC NULLS LAST, source) = 1
