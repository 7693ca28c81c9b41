-- uses: keyword_ranking
SELECT * FROM keyword_ranking WHERE result_rank <= 10
