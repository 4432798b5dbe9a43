WITH
${gold_leads}
SELECT game_minute, (floor(gold / 1000) * 1000)::BIGINT AS lead_from, count(*) AS matches,
       avg(radiant_win::INTEGER) AS radiant_win_rate, avg(radiant_xp_adv[game_minute + 1]) AS avg_xp_lead
FROM leads
GROUP BY 1, 2
