SELECT * FROM (VALUES ('buildings', (SELECT count(*) FROM buildings), 8),
                      ('readings_raw', (SELECT count(*) FROM readings_raw), 6),
                      ('weather_raw', (SELECT count(*) FROM weather_raw), 7),
                      ('tariffs', (SELECT count(*) FROM tariffs), 4)) AS t(table_name, rows, columns)
