"""The relational load equals one that goes row by row.  The broken rows are made up for the test."""

from __future__ import annotations

import random

from encore.operators import relational
from encore.operators.relational import RELATIONS, build_service_tables
from tests.builders import admin, artist, consumer, song, tables, ts

REFERENCES = {r.name: r.references for r in RELATIONS} | {"comments": (("songs_id", "songs"), ("consumers_users_id", "consumers"), ("comments_id", "comments"))}


def plain_rows(t, relation):
    seen = set()
    for row in sorted(getattr(t, relation.raw).collect(), key=lambda r: r.id):
        if repr(row) in seen:
            continue
        seen.add(repr(row))
        r, role = row.asDict(), {"administrators": row.asDict().get("administrator"), "consumers": row.asDict().get("consumer"), "artists": row.asDict().get("artist")}
        if relation.name in role:
            if role[relation.name]:
                yield {"users_id": row.id} | (role[relation.name].asDict() if relation.name != "administrators" else {})
        elif relation.name in ("collaborations", "album_orders", "playlist_orders"):
            owner, item = relation.keys[0]
            for x in r["collaborator_ids" if relation.raw == "songs" else "song_ids"]:
                yield {owner: row.id, item: x}
        else:
            yield {c: v for c, v in r.items() if c not in ("collaborator_ids", "song_ids", "consumer", "artist", "administrator")}


def load_row_by_row(t):
    loaded, counts = {}, {}
    for relation in RELATIONS:
        held, keys, rejected = set(), set(), 0
        loaded[relation.name] = held
        for row in plain_rows(t, relation):
            own = {(k, tuple(row[c] for c in k)) for k in relation.keys}
            missing = any(v is None for c, v in row.items() if c not in relation.optional)
            unknown = any(row[c] is not None and row[c] not in loaded[target] for c, target in REFERENCES[relation.name])
            if missing or unknown or own & keys:
                rejected += 1
            else:
                keys |= own
                held.add(next(iter(row.values())))
        counts[relation.name] = (len(keys) // len(relation.keys), rejected)
    return counts


def comment(cid, parent, song_id=1, author=1):
    return (cid, "text", ts("2025-01-01 00:00:00"), parent, song_id, author)


def test_load_equals_one_by_one(spark, tmp_path):
    draw = random.Random(3)
    users = [admin(900), *[consumer(i) for i in range(1, 20)], *[artist(i, f"a{i}", (1, 3, 7, 2)[i % 4]) for i in range(20, 30)]]
    users += [(40, "user3", "h", "s", "new@example.com", None, None, True), (41, "user41", "h", None, "e41", ("c", None, None), None, False)]
    songs = [song(i, f"t{draw.randrange(9)}", draw.choice([20, 21, 22, 5]), collaborators=[draw.randrange(18, 30) for _ in range(3)]) for i in range(1, 40)]
    songs += [(50, "979" + "0" * 9 + "1", "own", "Rock", 1, songs[0][5], False, 20, 1, []), songs[3]]
    lists = [[draw.randrange(1, 45) for _ in range(6)] + [None] for _ in range(30)]
    comments = [comment(i, draw.choice([None, draw.randrange(1, i + 2)]), draw.choice([1, 2, 3, 4]), draw.randrange(1, 22)) for i in range(1, 120)]
    moment = ts("2025-01-01 00:00:00")
    t = tables(
        spark,
        publishers=[(1, "p", "a@b.c"), (2, "q", "a@b.c"), (3, "r", "A@b.c"), (4, None, "d@b.c"), (5, "s", "d@b.c")],
        users=users,
        songs=songs,
        albums=[(i, f"al{i % 7}", draw.choice([20, 21, 22]), lists[i]) for i in range(15)],
        playlists=[(i, f"pl{i % 7}", False, draw.randrange(1, 22), lists[i]) for i in range(30)],
        streams=[(i % 50, moment, i % 50 % 45, i % 50 % 21, moment) for i in range(70)],
        comments=comments,
        bans=[(i, "r", moment, None, False, i, draw.choice([900, 40, 1])) for i in range(1, 45)],
    )
    got = {r.table_name: (r.loaded, r.rejected) for r in build_service_tables(t, str(tmp_path / "out")).collect()}
    assert got == load_row_by_row(t)
    assert all(got[n][0] for n in ("publishers", "artists", "songs", "albums", "album_orders", "comments", "bans"))
    order = spark.read.parquet(str(tmp_path / "out" / "album_orders" / "state=loaded")).where("albums_id = 0").orderBy("position").collect()
    assert all(lists[0][r.position - 1] == r.songs_id for r in order)


def test_comments_that_share_an_id(spark, tmp_path):
    """The second comment 3 hangs on a loaded one, so it is loaded, and so is what hangs on it."""
    rows = [comment(1, None), comment(3, 2), comment(3, 1), comment(4, 3), comment(4, 9), comment(5, 4), comment(6, 7), comment(7, None), comment(8, 8)]
    t = tables(
        spark, users=[admin(900), consumer(1), artist(20, "a")], publishers=[(1, "p", "a@b.c")], songs=[song(1, "t", 20)], comments=rows
    )
    got = {r.table_name: (r.loaded, r.rejected) for r in build_service_tables(t, str(tmp_path / "out")).collect()}
    assert got["comments"] == (5, 4)


def test_tasks_get_no_more_rows_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2, raising=False)
    publishers = next(r for r in relational.RELATIONS if r.name == "publishers")
    raw = spark.createDataFrame([(i // 2, "Label", f"{i // 2}@example.com") for i in range(40)], "id long, name string, email string")
    rows = relational._candidates(raw, publishers)
    assert rows.rdd.getNumPartitions() == 21 and rows.count() == 20
