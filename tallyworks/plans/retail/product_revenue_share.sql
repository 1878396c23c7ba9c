SELECT item_id, r.revenue::DOUBLE AS revenue, row_number() OVER ranking AS place,
       (sum(r.revenue) OVER ranking)::DOUBLE AS running_revenue,
       (sum(r.revenue) OVER ranking)::DOUBLE / nullif(sum(r.revenue) OVER (), 0) AS running_share
FROM ({{item_revenue}}) AS r
WINDOW ranking AS (ORDER BY r.revenue DESC, item_id)
