-- Every request of a full load.
source_ids (id_source, request_id) AS (
    SELECT 'pro_matches_fact.match_id', match_id FROM pro_matches_fact
    UNION SELECT 'pro_players_dict.account_id', account_id FROM pro_players_dict
    UNION SELECT 'heroes_dict.hero_id', hero_id FROM heroes_dict
),
planned AS (
    SELECT table_name, NULL::BIGINT AS request_id, priority, url, false AS templated, data_package_size
    FROM feed_catalog WHERE NOT contains(url, '<id>')
    UNION ALL
    SELECT table_name, request_id, priority, replace(url, '<id>', request_id::VARCHAR), true, data_package_size
    FROM feed_catalog JOIN source_ids USING (id_source) WHERE contains(url, '<id>')
)
