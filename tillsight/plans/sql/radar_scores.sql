-- Four scores from 0 to 100 per segment; printf rounds by the exact binary value.
-- uses: segment_summary
SELECT segment,
       printf('%.1f', 100 - if(r > 100, 100, r))::DOUBLE AS recency,
       printf('%.1f', if(f > 100, 100, f))::DOUBLE AS frequency,
       printf('%.1f', if(m > 100, 100, m))::DOUBLE AS monetary,
       printf('%.1f', if(a > 100, 100, a))::DOUBLE AS aov,
       coalesce(color, '#888') AS color
FROM (
    SELECT segment, avg_recency / 3.6 AS r, avg_frequency * 5 AS f, avg_monetary / 50 AS m,
           avg_aov / 30 AS a
    FROM segment_summary
)
LEFT JOIN segment_playbook USING (segment)
