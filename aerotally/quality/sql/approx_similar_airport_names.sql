WITH members AS (
    SELECT gazetteer_id, len(words) AS word_count, unnest(words) AS word
    FROM gazetteer JOIN name_words USING (airport_name)
)
SELECT a.gazetteer_id AS left_id, b.gazetteer_id AS right_id,
       count(*) / (a.word_count + b.word_count - count(*)) AS similarity
FROM members a JOIN members b ON a.word = b.word AND a.gazetteer_id < b.gazetteer_id
GROUP BY left_id, right_id, a.word_count, b.word_count HAVING similarity >= 0.65
