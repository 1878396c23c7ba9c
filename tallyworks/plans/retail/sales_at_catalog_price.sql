WITH versions AS (
    SELECT product_id, product_name, total_value, items_num AS lot_size,
           try_cast(regexp_extract(file_name, '^catalog-(\d{4}-\d\d-\d\d)\.txt$', 1) AS DATE)
               AS catalog_day
    FROM ({{parsed_product_lines}})
    WHERE reason IS NULL AND catalog_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, catalog_day ORDER BY line_id DESC) = 1
), sales AS (
    FROM ({{parsed_purchase_lines}}) WHERE reason IS NULL
), priced AS (
    SELECT *, (total_value::DECIMAL(30, 2) * 100)::HUGEINT * items_num AS lot_cents,
           CASE WHEN lot_size > 0
                THEN sign(lot_cents) * ((2 * abs(lot_cents) + lot_size) // (2 * lot_size::HUGEINT))
           END::DECIMAL(30, 0) * 0.01 AS price
    FROM sales LEFT JOIN versions ON product_id = item_id AND catalog_day <= txn_date
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY catalog_day DESC) = 1
)
SELECT line_id, txn_date, item_id, total_price::DOUBLE AS total_price, catalog_day, product_name,
       price::DOUBLE AS catalog_price, (priced.total_price - price)::DOUBLE AS price_gap
FROM priced
