"""Every job by name. A job takes a session and an input folder, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.analytics import heroes, leads, matches, players, teams
from feedmill.models import heroes as hero_models
from feedmill.models import players as player_models
from feedmill.models import predictions, ratings
from feedmill.monitoring import anomalies, service, staging, warehouse
from feedmill.plans import (
    envelopes,
    history,
    loading,
    planning,
    records,
    refresh,
    repairs,
    retention,
    work_lists,
)
from feedmill.streaming import loading as streamed_loading
from feedmill.streaming import matches as streamed_matches
from feedmill.streaming import tracking

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        refresh.refresh_warehouse,
        refresh.refresh_from_service,
        refresh.refresh_from_recording,
        planning.plan_requests,
        planning.resume_extraction,
        planning.plan_stale_requests,
        planning.plan_missing_details,
        work_lists.extract_work_list,
        envelopes.unpack_envelopes,
        envelopes.quarantine_envelopes,
        envelopes.restamp_envelopes,
        retention.purge_staging,
        retention.archive_expired_packages,
        retention.delete_repeated_packages,
        loading.load_all_feeds,
        loading.load_teams,
        loading.load_pro_players,
        loading.load_leagues,
        loading.load_heroes,
        loading.load_hero_stats,
        loading.load_pro_matches,
        loading.load_matches,
        loading.load_pro_players_heroes,
        loading.load_heroes_matchups,
        loading.load_by_declared_keys,
        loading.load_transformed_keys,
        repairs.reload_quarantined_records,
        repairs.rollback_load_job,
        repairs.backfill_added_fields,
        records.transform_fields,
        records.quarantine_records,
        records.record_lineage,
        records.merge_hero_feeds,
        records.team_change_feed,
        history.player_team_history,
        history.team_weekly_snapshots,
        history.ratings_at_match_time,
        streamed_loading.stream_load_warehouse,
        streamed_loading.stream_package_envelopes,
        streamed_matches.stream_match_freshness,
        streamed_matches.stream_match_detail_join,
        streamed_matches.stream_league_totals,
        tracking.stream_request_health,
        tracking.stream_response_completion,
        anomalies.detect_load_anomalies,
        service.retry_report,
        service.outage_windows,
        service.request_rate_peaks,
        service.unchanged_responses,
        service.approx_latency_quantiles,
        staging.job_audit,
        staging.schema_drift,
        staging.approx_refreshed_keys,
        warehouse.rule_violations,
        warehouse.orphan_references,
        warehouse.warehouse_profile,
        warehouse.reconcile_team_records,
        heroes.hero_draft_rates,
        heroes.hero_synergy,
        heroes.hero_counters,
        heroes.frequent_lineups,
        leads.lead_win_rates,
        leads.match_swings,
        leads.approx_lead_bands,
        matches.match_star,
        matches.match_rollup,
        players.signature_heroes,
        players.team_hero_pool,
        teams.league_standings,
        teams.team_head_to_head,
        teams.team_form,
        teams.match_series,
        hero_models.recommend_heroes,
        hero_models.hero_embeddings,
        player_models.cluster_players,
        player_models.similar_players,
        predictions.predict_win_from_draft,
        predictions.predict_win_in_game,
        predictions.predict_duration,
        ratings.team_monthly_ratings,
        ratings.team_strength,
        ratings.team_prestige,
        ratings.team_circuits,
    )
}

# Parts of those jobs that can be started alone, on the output folder that an earlier part has written to.
STEPS: dict[str, Callable[..., DataFrame]] = {
    step.__name__: step
    for step in (
        work_lists.fetch_work_list,
        repairs.reload_quarantine,
        repairs.undo_job,
    )
}
