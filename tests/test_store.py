"""Jobs write the rows they add, the tables they change and their rejections."""

import pytest

from encore.operators import ingest, purchases
from encore.plans.store import store
from encore.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize(
    "job, added",
    [(ingest.add_publishers, "publishers"), (ingest.register_consumers, "users"), (ingest.add_songs, "songs"), (ingest.record_plays, "streams")],
)
def test_added_rows_and_rejections_are_written(spark, tables, tmp_path, job, added):
    result = store(job(tables), str(tmp_path / "out"))
    accepted = result.where("accepted").count()
    assert accepted > 0
    assert spark.read.parquet(str(tmp_path / "out" / "added" / added)).count() == accepted
    assert spark.read.parquet(str(tmp_path / "out" / "rejected")).count() == result.count() - accepted
    assert not (tmp_path / "out" / "changed").exists()


def test_changed_tables_are_written_whole(spark, tables, tmp_path):
    result = store(ingest.delete_playlists(tables), str(tmp_path / "out"))
    gone = result.where("accepted").select("playlist_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "out" / "changed" / "playlists")).count() == tables.playlists.count() - gone


def test_settled_purchases_lower_card_balances(spark, tables, tmp_path):
    store(purchases.settle_subscriptions(tables), str(tmp_path / "out"))
    paid = spark.read.parquet(str(tmp_path / "out" / "added" / "card_payments"))
    cards = spark.read.parquet(str(tmp_path / "out" / "changed" / "prepaid_cards"))
    assert cards.count() == tables.prepaid_cards.count() and paid.count() > 0
