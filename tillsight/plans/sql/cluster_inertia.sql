-- Summed squared distances to the stored centres.
-- uses: labelled_points, usable_centres
SELECT model_name, centres, count(DISTINCT cluster)::INT AS used_clusters, count(*) AS customers,
       sum(distance * distance) AS inertia
FROM labelled_points
JOIN (SELECT model_name, count(*)::INT AS centres FROM usable_centres GROUP BY ALL)
    USING (model_name)
GROUP BY model_name, centres
