-- The five descriptions with the most revenue in each segment.
-- uses: lines_with_segment
SELECT segment, description,
       row_number() OVER (PARTITION BY segment ORDER BY sum(line_total) DESC, description)::INT
           AS place,
       sum(line_total)::DOUBLE AS revenue
FROM lines_with_segment
WHERE description IS NOT NULL
GROUP BY segment, description
QUALIFY place <= 5
