WITH
${loaded_tables}
SELECT * REPLACE (strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time) FROM loaded_summaries
