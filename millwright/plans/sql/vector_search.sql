-- uses: vector_ranking
SELECT * FROM vector_ranking WHERE result_rank <= 10
