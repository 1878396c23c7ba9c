-- An expression: the exact product of the list "factors", null if it is empty or too large.
CASE WHEN list_contains(factors, 0) THEN 0
     WHEN list_sum([log2(greatest(abs(f::DOUBLE), 1)) FOR f IN factors]) < 64
     THEN nullif(try_cast(try(list_reduce(factors::HUGEINT[], lambda a, b: a * b)) AS BIGINT),
                 (-9223372036854775808)::BIGINT) END
