-- uses: term_scores, filtered_documents
WITH asked AS (
    SELECT DISTINCT request_id,
           unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term
    FROM search_requests
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(sum(weight), 6) DESC, doc_id)::INTEGER AS result_rank,
       doc_id, sum(weight) AS score
FROM asked JOIN term_scores USING (term) JOIN filtered_documents USING (request_id, doc_id)
GROUP BY request_id, doc_id
