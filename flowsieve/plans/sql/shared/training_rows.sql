SELECT * FROM numeric_flows WHERE source_table = 'labelled_flows' AND scorable AND label_name <> ''
