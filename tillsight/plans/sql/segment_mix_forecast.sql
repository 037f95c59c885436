-- Twelve steps of the Markov chain that the pooled moves define.
-- uses: segment_history, segment_migration
WITH RECURSIVE segments(segment) AS (
    VALUES ('Champions'), ('Loyal Customers'), ('Promising'), ('At-Risk'), ('Hibernating'),
           ('Needs Attention')
), chances AS (
    SELECT from_segment, to_segment,
           sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_segment) AS chance
    FROM segment_migration
    GROUP BY from_segment, to_segment
    UNION ALL
    SELECT segment, segment, (segment NOT IN (SELECT from_segment FROM segment_migration))::INT
    FROM segments
), steps(months_ahead, segment, expected_customers) AS (
    SELECT 0, segment,
           (count(*) FILTER (month = (SELECT max(month) FROM segment_history)))::DOUBLE
    FROM segments LEFT JOIN segment_history USING (segment)
    GROUP BY segment
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * chance)
    FROM steps JOIN chances ON from_segment = segment
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_segment
)
SELECT * FROM steps
