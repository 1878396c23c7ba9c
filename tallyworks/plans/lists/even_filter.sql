SELECT pos, num FROM number_list WHERE num % 2 = 0
