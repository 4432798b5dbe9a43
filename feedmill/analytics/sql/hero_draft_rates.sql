WITH
${draft_entries},
patches AS (
    SELECT patch, count(DISTINCT match_id) AS drafts, lag(patch) OVER (ORDER BY patch) AS patch_before
    FROM entries WHERE patch IS NOT NULL GROUP BY patch
),
rates AS (
    SELECT patch, patch_before, hero_id, count(DISTINCT match_id) FILTER (is_pick) AS picks,
           count(DISTINCT match_id) FILTER (NOT is_pick) AS bans, count(DISTINCT match_id) / drafts AS contest_rate
    FROM entries JOIN patches USING (patch)
    WHERE hero_id IS NOT NULL AND is_pick IS NOT NULL
    GROUP BY patch, patch_before, hero_id, drafts
)
SELECT r.patch, r.hero_id, r.picks, r.bans, r.contest_rate,
       (SELECT avg(won::INTEGER) FROM picks p WHERE p.patch = r.patch AND p.hero_id = r.hero_id) AS win_rate,
       if(r.patch_before IS NULL, NULL, r.contest_rate - coalesce(b.contest_rate, 0)) AS contest_change
FROM rates r LEFT JOIN rates b ON b.patch = r.patch_before AND b.hero_id = r.hero_id
