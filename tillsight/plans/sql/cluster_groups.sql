-- Customers by cluster, within each stored model.
-- uses: customer_rfm, labelled_points
SELECT *, model_name AS whole, cluster AS part
FROM customer_rfm JOIN labelled_points USING (customer_id)
