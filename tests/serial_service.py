"""The service's write requests applied one at a time in plain Python, for bodies whose fields are all valid."""

from __future__ import annotations

import datetime as dt
import json

FOREVER = dt.datetime(9999, 1, 1)
MONTHS = {"month": (1, 7), "quarter": (3, 21), "semester": (6, 42)}


def later(start: dt.datetime, months: int) -> dt.datetime:
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    last = (dt.date(year + (month == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(1)).day
    return start.replace(year=year, month=month + 1, day=min(start.day, last))


class Service:
    def __init__(self, t):
        rows = {n: [r.asDict(recursive=True) for r in getattr(t, n).collect()] for n in (
            "publishers", "users", "songs", "albums", "playlists", "subscriptions", "prepaid_cards", "comments", "bans", "streams")}
        self.tables = {n: {r["id"]: r for r in v} for n, v in rows.items()}
        self.next = {n: max(v, default=0) for n, v in self.tables.items()}

    def add(self, table: str, **row) -> None:
        self.next[table] += 1
        self.tables[table][self.next[table]] = {"id": self.next[table], **row}

    def held(self, table: str, **values) -> bool:
        return any(all(r[k] == v for k, v in values.items()) for r in self.tables[table].values())

    def banned(self, user, at) -> bool:
        return any(b["users_id"] == user and (b["end_time"] or FOREVER) > at for b in self.tables["bans"].values())

    def role(self, user, name) -> bool:
        return bool(self.tables["users"].get(user, {}).get(name))

    def paid_until(self, user):
        return max((s["end_time"] for s in self.tables["subscriptions"].values() if s["consumers_users_id"] == user), default=None)

    def premium(self, user, at) -> bool:
        end = self.paid_until(user)
        return end is not None and end + dt.timedelta(minutes=1) > at

    def song_ok(self, artist, ismn, title, guests) -> bool:
        free = not self.held("songs", ismn=ismn) and not self.held("songs", artists_users_id=artist, title=title)
        return free and all(g != artist and self.role(g, "artist") for g in guests)

    def apply(self, r) -> bool:
        """Whether the request is accepted."""
        me, at, t = r.actor_id, r.requested_at, self.tables
        b, parts = json.loads(r.body) if r.body else {}, r.path.split("/")[2:]
        ids = [int(p) for p in parts[1:]] if parts[0] in ("comment", "playlist", "unban") else []
        what = r.method + " " + (parts[0] if not parts[0].isdigit() else "play") + ("/" * len(parts[1:]))
        if what == "POST consumer":
            if self.held("users", username=b["username"]) or self.held("users", email=b["email"]):
                return False
            self.add("users", username=b["username"], email=b["email"], consumer=True, artist=None, administrator=False)
            return True
        if self.banned(me, at):
            return False
        needed = {"POST song": "artist", "POST album": "artist"} | dict.fromkeys(
            ["POST publisher", "POST artist", "POST card", "POST ban", "PUT unban/"], "administrator")
        if what != "DELETE comment/" and not self.role(me, needed.get(what, "consumer")):
            return False
        if what == "POST publisher":
            ok = not self.held("publishers", email=b["email"])
            if ok:
                self.add("publishers", name=b["name"], email=b["email"])
        elif what == "POST artist":
            ok = b["publisher"] in t["publishers"] and not self.held("users", username=b["username"]) and not self.held("users", email=b["email"])
            if ok:
                self.add("users", username=b["username"], email=b["email"], consumer=None, artist={"publishers_id": b["publisher"]}, administrator=False)
        elif what == "POST song":
            ok = self.song_ok(me, b["ismn"], b["title"], b["collaborator_list"])
            if ok:
                self.add("songs", ismn=b["ismn"], title=b["title"], artists_users_id=me)
        elif what == "POST album":
            new = b["new_song_list"]
            ok = not self.held("albums", artists_users_id=me, title=b["title"]) and all(t["songs"].get(s, {}).get("artists_users_id") == me for s in b["existing_song_list"])
            ok = ok and all(self.song_ok(me, x[0], x[1], x[6]) for x in new) and len({x[0] for x in new}) == len({x[1] for x in new}) == len(new)
            if ok:
                songs = list(b["existing_song_list"])
                for x in new:
                    self.add("songs", ismn=x[0], title=x[1], artists_users_id=me)
                    songs.append(self.next["songs"])
                self.add("albums", title=b["title"], artists_users_id=me, song_ids=songs)
        elif what == "POST playlist":
            ok = self.premium(me, at) and all(s in t["songs"] for s in b["song_list"]) and not self.held("playlists", consumers_users_id=me, name=b["name"])
            if ok:
                self.add("playlists", name=b["name"], private=b["private"], consumers_users_id=me, song_ids=b["song_list"])
        elif what == "DELETE playlist/":
            row = t["playlists"].get(ids[0])
            ok = bool(row) and row["consumers_users_id"] == me and (not row["private"] or self.premium(me, at))
            if ok:
                del t["playlists"][ids[0]]
        elif what == "POST card":
            ok = not self.held("prepaid_cards", number=b["number"])
            if ok:
                self.add("prepaid_cards", number=b["number"], credit=b["credit"])
        elif what == "POST subscription":
            cards = sorted((c for c in t["prepaid_cards"].values() if c["number"] in b["cards"]), key=lambda c: c["id"])
            months, price = MONTHS[b["period"]]
            ok = len(cards) == len(b["cards"]) and sum(c["credit"] for c in cards) >= price
            if ok:
                for c in cards:
                    used = min(c["credit"], price)
                    c["credit"], price = c["credit"] - used, price - used
                start = max(at, self.paid_until(me) or at)
                self.add("subscriptions", start_time=start, end_time=later(start, months), consumers_users_id=me)
        elif what in ("POST comment/", "POST comment//"):
            ok = ids[0] in t["songs"] and (len(ids) == 1 or ids[1] in t["comments"])
            if ok:
                self.add("comments", comments_id=ids[1] if len(ids) > 1 else None, songs_id=ids[0], consumers_users_id=me)
        elif what == "DELETE comment/":
            row = t["comments"].get(ids[0])
            ok = bool(row) and (self.role(me, "administrator") or self.role(me, "consumer") and row["consumers_users_id"] == me)
            gone = [ids[0]] if ok else []
            while gone:
                del t["comments"][gone[0]]
                gone = gone[1:] + [c for c, x in t["comments"].items() if x["comments_id"] == gone[0]]
        elif what == "POST ban":
            ok = b["user_id"] in t["users"] and not self.role(b["user_id"], "administrator") and not self.banned(b["user_id"], at)
            if ok:
                end = b["end_time"] and dt.datetime.fromisoformat(b["end_time"])
                self.add("bans", users_id=b["user_id"], end_time=end, manual_unban=False)
        elif what == "PUT unban/":
            ok = ids[0] in t["users"]
            for ban in t["bans"].values() if ok else ():
                if ban["users_id"] == ids[0] and (ban["end_time"] or FOREVER) > at:
                    ban.update(end_time=at, manual_unban=True)
        else:
            ok = int(parts[0]) in t["songs"]
            if ok:
                self.add("streams", songs_id=int(parts[0]), consumers_users_id=me)
        return ok
