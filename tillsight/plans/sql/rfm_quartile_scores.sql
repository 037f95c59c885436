-- Grades from 1 to 4 by the number of quartiles reached.
-- uses: segmented_groups
SELECT customer_id,
       1 + (recency <= r[1])::INT + (recency <= r[2])::INT + (recency <= r[3])::INT AS r_score,
       1 + (frequency >= f[1])::INT + (frequency >= f[2])::INT + (frequency >= f[3])::INT
           AS f_score,
       1 + (cents >= m[1])::INT + (cents >= m[2])::INT + (cents >= m[3])::INT AS m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code
FROM segmented_groups
