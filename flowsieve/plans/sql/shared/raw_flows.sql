-- The three flow tables as one.
SELECT 'flow_captures' AS source_table, * FROM flow_captures
UNION ALL BY NAME SELECT 'labelled_flows' AS source_table, * FROM labelled_flows
UNION ALL BY NAME SELECT 'flow_feed' AS source_table, * FROM flow_feed
