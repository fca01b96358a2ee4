-- Sales at each level of the product hierarchy, as a share of the level above.
WITH levels AS (
    SELECT (3 - bit_count(grouping(category, subcategory, product_number)))::INTEGER AS depth,
           category, subcategory, product_number,
           count(DISTINCT order_number) AS order_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM {{sales_flat_table}}
    GROUP BY ROLLUP (category, subcategory, product_number)
)
SELECT child.*, child.sales_amount / nullif(parent.sales_amount, 0) AS share_of_parent
FROM levels AS child
LEFT JOIN levels AS parent
       ON parent.depth = child.depth - 1
      AND parent.category IS NOT DISTINCT FROM if(child.depth > 1, child.category, NULL)
      AND parent.subcategory IS NOT DISTINCT FROM if(child.depth > 2, child.subcategory, NULL)
