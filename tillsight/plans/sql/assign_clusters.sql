-- The nearest centre of each stored model for each customer.
-- uses: labelled_points
SELECT model_name, customer_id, cluster, distance FROM labelled_points
