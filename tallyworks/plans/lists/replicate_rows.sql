SELECT pos, unnest([1, 2, 3]) AS copy_no, num FROM number_list
