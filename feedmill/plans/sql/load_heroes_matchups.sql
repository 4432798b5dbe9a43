WITH
${feed_rows}
SELECT * FROM new_matchups
