-- Each customer with each action of their segment.
-- uses: customer_segments
SELECT customer_id, coalesce(action_no, 0)::INT AS action_no, segment, action,
       value_tier, risk, clv_outlook, strategy
FROM customer_segments
LEFT JOIN segment_playbook USING (segment)
LEFT JOIN (
    SELECT segment, unnest(actions) AS action, generate_subscripts(actions, 1) AS action_no
    FROM segment_playbook
) USING (segment)
