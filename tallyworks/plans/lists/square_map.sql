SELECT pos, num, num::BIGINT * num AS square FROM number_list
