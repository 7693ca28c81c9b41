SELECT DISTINCT ON (doc_id) *,
       regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}]+') AS terms
FROM maintenance_docs
ORDER BY doc_id, last_updated DESC
