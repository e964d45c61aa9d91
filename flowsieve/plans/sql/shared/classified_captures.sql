SELECT * FROM numeric_flows LEFT JOIN (SELECT * FROM verdicts WHERE is_current) USING (x)
WHERE source_table = 'flow_captures'
