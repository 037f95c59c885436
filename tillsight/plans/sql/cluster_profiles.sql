-- The summary figures of each cluster.
-- uses: profiles = group_summary(summary_groups = cluster_groups)
SELECT whole AS model_name, part AS cluster, * EXCLUDE (whole, part) FROM profiles
