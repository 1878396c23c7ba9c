WITH lines AS ({{basket_items}}),
singles AS (SELECT item_id, count(*) AS baskets FROM lines GROUP BY item_id),
bundles AS MATERIALIZED (
    SELECT string_split(item_ids, ',')::BIGINT[] AS items, baskets FROM ({{frequent_itemsets}})
    UNION ALL
    SELECT [item_id], baskets FROM singles
), splits AS (
    SELECT list_filter(items, lambda other: other <> item_id) AS items, item_id, baskets
    FROM (SELECT *, unnest(items) AS item_id FROM bundles)
)
SELECT array_to_string(items, ',') AS given_ids, item_id, splits.baskets,
       splits.baskets / bundles.baskets AS confidence,
       confidence * (SELECT count(DISTINCT basket) FROM lines) / singles.baskets AS lift
FROM splits JOIN bundles USING (items) JOIN singles USING (item_id)
WHERE splits.baskets * 5 >= bundles.baskets
