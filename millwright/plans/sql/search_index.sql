-- uses: search_postings
SELECT * EXCLUDE (last_updated), count(*) OVER (PARTITION BY term) AS doc_frequency
FROM search_postings
