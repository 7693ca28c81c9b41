-- uses: keyword_ranking, vector_ranking, current_documents
WITH fused AS (
    SELECT request_id, doc_id, sum(1 / (60 + result_rank)) AS fused_score
    FROM (SELECT * FROM keyword_ranking UNION ALL SELECT * FROM vector_ranking)
    WHERE result_rank <= 100
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(fused_score, 9) DESC, doc_id)::INTEGER AS result_rank,
       doc_id, fused_score, title, category, equipment_type, equipment_id, author,
       doc_date::VARCHAR AS doc_date, left(content, 2000) AS snippet
FROM fused JOIN current_documents USING (doc_id)
QUALIFY result_rank <= 10
