SELECT place, word, num
FROM (SELECT row_number() OVER (ORDER BY pos) AS place, word FROM word_list)
JOIN (SELECT row_number() OVER (ORDER BY pos) AS place, num FROM number_list) USING (place)
