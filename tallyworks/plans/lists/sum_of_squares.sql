SELECT count(num) AS value_count, sum(num::BIGINT * num)::DECIMAL(38, 0) AS square_sum
FROM number_list
