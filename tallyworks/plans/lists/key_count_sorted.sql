SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY word NULLS LAST) AS place
FROM word_list
GROUP BY word
