-- same as: append_watch_events
