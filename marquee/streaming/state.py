"""Keyed state handlers for ``applyInPandasWithState``."""

from __future__ import annotations

import pandas as pd

from marquee.functions.portable import by_value

by_value(__name__)

GUEST_STATE = "chat_ids array<bigint>, created array<timestamp_ntz>, roles array<string>, messages array<string>"
GUEST_OUTPUT = "session_id string, chat_id bigint, role string, message string, created_at timestamp_ntz"


def guest_context_handler(keep: int):
    """Newest ``keep`` messages of one guest session, emitted whole on every
    update."""
    columns = ["chat_id", "created_at", "role", "message"]

    def handle(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True)
        parts = [new[columns]]
        if state.exists:
            parts.insert(0, pd.DataFrame(dict(zip(columns, map(list, state.get)))))
        rows = pd.concat(parts, ignore_index=True).drop_duplicates("chat_id")
        rows = rows.sort_values(["created_at", "chat_id"]).tail(keep).reset_index(drop=True)
        state.update((rows["chat_id"].astype("int64").tolist(), rows["created_at"].tolist(),
                      rows["role"].tolist(), rows["message"].tolist()))
        state.setTimeoutTimestamp(int(new["arrival_ms"].max()))
        yield rows.assign(session_id=key[0])[["session_id", "chat_id", "role", "message", "created_at"]]

    return handle


CHAT_STATE = (
    "context string, request_ids array<bigint>, times array<timestamp_ntz>, messages array<string>, "
    "replies array<string>, cleared_at timestamp_ntz, cleared_by bigint"
)
CHAT_OUTPUT = (
    "user_id bigint, movie_id bigint, cleared struct<received_at:timestamp_ntz,request_id:bigint>, context string, "
    "turns array<struct<received_at:timestamp_ntz,request_id:bigint,message:string,reply:string>>"
)


def movie_chat_handler():
    """Conversation state of one (user, movie): the context of the first
    message, every turn in log order, and the last clear event, which drops
    all turns logged before it."""
    def handle(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        context, turns, cleared = None, {}, None
        if state.exists:
            context, ids, times, messages, replies, cleared_at, cleared_by = state.get
            turns = {(pd.Timestamp(t), int(i)): (m, r) for i, t, m, r in zip(ids, times, messages, replies)}
            cleared = (pd.Timestamp(cleared_at), int(cleared_by)) if cleared_by is not None else None
        contexts, arrival = {}, 0
        for new in batches:
            # Most conversations are short, so plain columns are quicker than rows of pandas.
            columns = (new[c].tolist() for c in ("received_at", "request_id", "kind", "message", "reply", "context"))
            for received_at, request_id, kind, message, reply, told in zip(*columns):
                at = (received_at, int(request_id))
                if kind == "clear":
                    cleared = max(cleared or at, at)
                elif at not in turns:
                    turns[at], contexts[at] = (message, reply), told
            arrival = max(arrival, int(new["arrival_ms"].max()))
        turns = {at: turns[at] for at in sorted(turns) if cleared is None or at > cleared}
        context = contexts.get(min(turns), context) if turns else None
        at, by = cleared or (None, None)
        state.update((context, [i for _, i in turns], [t.to_pydatetime() for t, _ in turns],
                      [m for m, _ in turns.values()], [r for _, r in turns.values()],
                      at and at.to_pydatetime(), by))
        state.setTimeoutTimestamp(arrival)
        yield pd.DataFrame({
            "user_id": [key[0]], "movie_id": [key[1]],
            "cleared": [cleared and {"received_at": at, "request_id": by}], "context": [context],
            "turns": [[{"received_at": t, "request_id": i, "message": m, "reply": r} for (t, i), (m, r) in turns.items()]],
        })

    return handle
