SELECT * FROM (VALUES
  ('input', (SELECT count(*) FROM readings_raw)),
  ('bad_timestamp', (SELECT count(*) FROM reasoned WHERE reason = 'bad_timestamp')),
  ('non_numeric', (SELECT count(*) FROM reasoned WHERE reason = 'non_numeric')),
  ('negative', (SELECT count(*) FROM reasoned WHERE reason = 'negative')),
  ('above_10000', (SELECT count(*) FROM reasoned WHERE reason = 'above_10000')),
  ('duplicate', (SELECT count(*) FROM reasoned WHERE reason IS NULL) - (SELECT count(*) FROM clean)),
  ('removed', (SELECT count(*) FROM readings_raw) - (SELECT count(*) FROM clean)),
  ('kept', (SELECT count(*) FROM clean)),
  ('hourly', (SELECT count(*) FROM hourly))) AS t(stage, rows)
