-- The drill-down for the six segments and one mistyped name.
-- uses: customer_segments, segment_summary, top_products_by_segment
SELECT segment, coalesce(customers, []) AS customers, meta, stats,
       coalesce(top_products, []) AS top_products
FROM (
    VALUES ('Champions'), ('Loyal Customers'), ('Promising'), ('At-Risk'), ('Hibernating'),
           ('Needs Attention')
) AS requested(segment)
LEFT JOIN (
    SELECT segment,
           list(struct_pack(customer_id, recency, frequency, monetary, aov, purchase_span, country)
                ORDER BY customer_id)[:500] AS customers
    FROM customer_segments
    GROUP BY segment
) USING (segment)
LEFT JOIN (
    SELECT segment,
           struct_pack(color, emoji, value_tier, description, strategy, actions, clv_outlook, risk)
               AS meta
    FROM segment_playbook
) USING (segment)
LEFT JOIN (
    SELECT segment,
           struct_pack(customer_count, avg_recency, avg_frequency, avg_monetary, total_revenue,
                       avg_aov, revenue_share, customer_share) AS stats
    FROM segment_summary
) USING (segment)
LEFT JOIN (
    SELECT segment, list(struct_pack(description, revenue) ORDER BY place) AS top_products
    FROM top_products_by_segment
    GROUP BY segment
) USING (segment)
