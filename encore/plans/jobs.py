"""One function per job, taking ``(spark, root)`` where ``root`` is the folder that holds
``<table>.parquet`` for every table.  Each returns the job's result DataFrame.  Jobs that
add, change or reject rows also write these below the checkpoint root, to a fresh folder
named after the job (see ``encore.plans.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.status import user_roles as _user_roles
from encore.operators import accounts, billing, catalog, comments, ingest, listening, logins, purchases, quality, relational, royalties, suggestions, traffic, validation
from encore.plans import batch, export
from encore.plans.store import store, store_frames, store_result
from encore.session import scratch_path
from encore.streaming import jobs as streaming
from encore.sources.requests import parse_request_log as _parse_request_log
from encore.sources.tables import Tables, load_music_tables as _load


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def load_music_tables(spark: SparkSession, root: str) -> DataFrame:
    return _load(_t(spark, root))


def monthly_genre_report(spark: SparkSession, root: str) -> DataFrame:
    return listening.monthly_genre_report(_t(spark, root))


def monthly_genre_report_trailing_12m(spark: SparkSession, root: str) -> DataFrame:
    return listening.monthly_genre_report_trailing_12m(_t(spark, root))


def top10_songs(spark: SparkSession, root: str) -> DataFrame:
    """The top tens; their header and entries tables are written beside them."""
    folder = scratch_path(spark, "top10_songs")
    top10 = store_result(listening.top10_songs(_t(spark, root)), folder)
    header, entries = listening.top10_tables(top10)
    store_frames({"added/top_10s": header, "added/top_10s_songs": entries}, folder)
    return top10


def top10_view(spark: SparkSession, root: str) -> DataFrame:
    return listening.top10_view(_t(spark, root))


def song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return listening.song_play_counts(_t(spark, root))


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return listening.artist_play_counts(_t(spark, root))


def genre_month_trends(spark: SparkSession, root: str) -> DataFrame:
    return listening.genre_month_trends(_t(spark, root))


def approx_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return listening.approx_song_listeners(_t(spark, root))


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    return listening.daily_active_listeners(_t(spark, root))


def top_songs_by_month(spark: SparkSession, root: str) -> DataFrame:
    return listening.top_songs_by_month(_t(spark, root))


def listener_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    return listening.listener_genre_affinity(_t(spark, root))


def late_play_audit(spark: SparkSession, root: str) -> DataFrame:
    return listening.late_play_audit(_t(spark, root))


def dedupe_play_events(spark: SparkSession, root: str) -> DataFrame:
    return listening.dedupe_play_events(_t(spark, root))


def song_info(spark: SparkSession, root: str) -> DataFrame:
    return catalog.song_info(_t(spark, root))


def artist_info(spark: SparkSession, root: str) -> DataFrame:
    return catalog.artist_info(_t(spark, root))


def playlist_song_reach(spark: SparkSession, root: str) -> DataFrame:
    return catalog.playlist_song_reach(_t(spark, root))


def search_songs(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_songs(_t(spark, root))


def search_artists(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_artists(_t(spark, root))


def search_playlists(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_playlists(_t(spark, root))


def playlist_info(spark: SparkSession, root: str) -> DataFrame:
    return catalog.playlist_info(_t(spark, root))


def active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return billing.active_subscriptions(_t(spark, root))


def subscription_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.subscription_revenue_by_month(_t(spark, root))


def card_balance_audit(spark: SparkSession, root: str) -> DataFrame:
    return billing.card_balance_audit(_t(spark, root))


def premium_lapse_report(spark: SparkSession, root: str) -> DataFrame:
    return billing.premium_lapse_report(_t(spark, root))


def subscription_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    return billing.subscription_overlap_audit(_t(spark, root))


def song_root_comments(spark: SparkSession, root: str) -> DataFrame:
    return comments.song_root_comments(_t(spark, root))


def comment_info(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_info(_t(spark, root))


def comment_activity_by_song(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_activity_by_song(_t(spark, root))


def comment_thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_thread_sizes(_t(spark, root))


def user_roles(spark: SparkSession, root: str) -> DataFrame:
    return _user_roles(_t(spark, root))


def ban_history(spark: SparkSession, root: str) -> DataFrame:
    return accounts.ban_history(_t(spark, root))


def account_identity_audit(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_identity_audit(_t(spark, root))


def consumer_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return accounts.consumer_activity_summary(_t(spark, root))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_keys(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, root))


def build_service_tables(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and rejected rows of each relational table; the tables are written to a fresh folder."""
    return relational.build_service_tables(_t(spark, root), scratch_path(spark, "service-tables"))


def parse_request_log(spark: SparkSession, root: str) -> DataFrame:
    return _parse_request_log(_t(spark, root).requests)


def quarantine_bad_requests(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined requests; the ids of those that passed are written beside them."""
    folder = scratch_path(spark, "quarantine_bad_requests")
    quarantined, passed = traffic.quarantine_bad_requests(_t(spark, root))
    store_frames({"passed": passed.select("request_id")}, folder)
    return store_result(quarantined, folder)


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    return traffic.authorize_requests(_t(spark, root))


def request_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return traffic.request_outcome_summary(_t(spark, root))


def route_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    return traffic.route_traffic_summary(_t(spark, root))


def rate_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    return traffic.rate_limit_audit(_t(spark, root))


def verify_logins(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every login; the rows of the login log are written beside it."""
    folder = scratch_path(spark, "verify_logins")
    outcomes = store_result(logins.verify_logins(_t(spark, root)).select("request_id", "requested_at", "outcome", "user_id", "ip"), folder)
    store_frames({"added/logins": logins.login_rows(outcomes)}, folder)
    return outcomes.drop("requested_at")


def login_failure_audit(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_failure_audit(_t(spark, root))


def register_consumers(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.register_consumers(_t(spark, root)), scratch_path(spark, "register_consumers"))


def register_artists(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.register_artists(_t(spark, root)), scratch_path(spark, "register_artists"))


def add_publishers(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.add_publishers(_t(spark, root)), scratch_path(spark, "add_publishers"))


def issue_cards(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.issue_cards(_t(spark, root)), scratch_path(spark, "issue_cards"))


def add_songs(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.add_songs(_t(spark, root)), scratch_path(spark, "add_songs"))


def add_albums(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.add_albums(_t(spark, root)), scratch_path(spark, "add_albums"))


def add_playlists(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.add_playlists(_t(spark, root)), scratch_path(spark, "add_playlists"))


def delete_playlists(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.delete_playlists(_t(spark, root)), scratch_path(spark, "delete_playlists"))


def record_plays(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.record_plays(_t(spark, root)), scratch_path(spark, "record_plays"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    plays = ingest.record_plays(_t(spark, root)).result
    return plays.filter("accepted").select("request_id", plays["stream_id"].alias("new_id"))


def add_comments(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.add_comments(_t(spark, root)), scratch_path(spark, "add_comments"))


def add_replies(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.add_replies(_t(spark, root)), scratch_path(spark, "add_replies"))


def delete_comment_threads(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.delete_comment_threads(_t(spark, root)), scratch_path(spark, "delete_comment_threads"))


def apply_bans(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.apply_bans(_t(spark, root)), scratch_path(spark, "apply_bans"))


def apply_unbans(spark: SparkSession, root: str) -> DataFrame:
    return store(ingest.apply_unbans(_t(spark, root)), scratch_path(spark, "apply_unbans"))


def subscription_periods(spark: SparkSession, root: str) -> DataFrame:
    return purchases.subscription_periods(_t(spark, root))


def allocate_card_payments(spark: SparkSession, root: str) -> DataFrame:
    return purchases.allocate_card_payments(_t(spark, root))


def settle_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return store(purchases.settle_subscriptions(_t(spark, root)), scratch_path(spark, "settle_subscriptions"))


def validate_request_fields(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_request_fields(_t(spark, root))


def apply_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Refused requests of the whole log; the tables' new states are written beside them."""
    return store(batch.apply_request_batch(_t(spark, root)), scratch_path(spark, "apply_request_batch"))


def export_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export every table as Parquet and the song and artist profiles as JSON lines
    to a fresh folder below the checkpoint root, and report the round-trip counts."""
    t = _t(spark, root)
    base = scratch_path(spark, "export_tables")
    names = ("publishers", "users", "songs", "albums", "playlists", "streams", "subscriptions", "prepaid_cards", "comments", "bans", "requests")
    tables = {n: getattr(t, n) for n in names}
    nested = {"song_info": catalog.song_info(t), "artist_info": catalog.artist_info(t)}
    written = {}
    for name, path in export.export_tables(tables, f"{base}/tables", "parquet").items():
        written[name] = ("parquet", path, tables[name])
    for name, path in export.export_tables(nested, f"{base}/results", "json").items():
        written[name] = ("json", path, nested[name])
    return export.export_report(spark, written)


def ingest_play_events(spark: SparkSession, root: str) -> DataFrame:
    return streaming.ingest_play_events(spark, root)


def daily_song_plays_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming.daily_song_plays_stream(spark, root)


def top10_incremental(spark: SparkSession, root: str) -> DataFrame:
    return streaming.top10_incremental(spark, root)


def rate_limit_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming.rate_limit_audit_stream(spark, root)


def register_admins(spark: SparkSession, root: str) -> DataFrame:
    """Administrator accounts for the staff tool's sign-up requests (table ``admin_signups``)."""
    signups = spark.read.parquet(f"{root}/admin_signups.parquet").dropDuplicates(["id"]).withColumnRenamed("id", "request_id")
    return store(ingest.register_admins(_t(spark, root), signups), scratch_path(spark, "register_admins"))


def royalty_statements(spark: SparkSession, root: str) -> DataFrame:
    return royalties.royalty_statements(_t(spark, root))


def next_song_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.next_song_suggestions(_t(spark, root))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.song_recommendations(_t(spark, root))


def premium_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.premium_churn_by_month(_t(spark, root))


def playlist_churn(spark: SparkSession, root: str) -> DataFrame:
    """Playlists created and deleted per day (table ``playlist_events``)."""
    schema = "id long, event_time timestamp_ntz, action string, playlists_id long, consumers_users_id long"
    return catalog.playlist_churn(spark.read.schema(schema).parquet(f"{root}/playlist_events.parquet"))


def album_info(spark: SparkSession, root: str) -> DataFrame:
    return catalog.album_info(_t(spark, root))


def ban_effect_report(spark: SparkSession, root: str) -> DataFrame:
    return accounts.ban_effect_report(_t(spark, root))


def new_address_logins_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming.new_address_logins_stream(spark, root)
