SELECT * FROM ({{product_revenue}}) WHERE place <= 10
