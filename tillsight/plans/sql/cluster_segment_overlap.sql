-- Customers by cluster and segment.
-- uses: customer_segments, labelled_points
SELECT model_name, cluster, segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, cluster) AS share_of_cluster,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, segment) AS share_of_segment,
       row_number() OVER (PARTITION BY model_name, cluster ORDER BY count(*) DESC, segment) = 1
           AS is_dominant
FROM labelled_points JOIN customer_segments USING (customer_id)
GROUP BY model_name, cluster, segment
