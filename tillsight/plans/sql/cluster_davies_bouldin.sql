-- The Davies-Bouldin index of each stored model.
-- uses: labelled_points
WITH means AS (
    SELECT model_name, cluster, [avg(point[1]), avg(point[2]), avg(point[3])] AS mean
    FROM labelled_points
    GROUP BY model_name, cluster
), shapes AS (
    SELECT model_name, cluster, mean, count(*) AS size, avg(list_distance(point, mean)) AS scatter
    FROM labelled_points JOIN means USING (model_name, cluster)
    GROUP BY model_name, cluster, mean
), worst AS (
    SELECT model_name, a.size,
           max(coalesce((a.scatter + b.scatter) / nullif(list_distance(a.mean, b.mean), 0), 0))
               AS ratio
    FROM shapes AS a JOIN shapes AS b USING (model_name)
    GROUP BY model_name, a.cluster, a.size
)
SELECT model_name, count(*)::INT AS used_clusters,
       CASE WHEN count(*) >= 2 AND count(*) < sum(size) THEN avg(ratio) END AS davies_bouldin
FROM worst
GROUP BY model_name
