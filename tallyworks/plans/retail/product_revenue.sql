SELECT row_number() OVER (ORDER BY product_name NULLS LAST, product_id,
                                   total_value NULLS LAST, items_num NULLS LAST) AS place,
       product_id, product_name, total_value::DOUBLE AS total_value, items_num,
       revenue::DOUBLE AS revenue
FROM products JOIN ({{item_revenue}}) ON product_id = item_id
