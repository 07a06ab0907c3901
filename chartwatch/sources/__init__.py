"""Sources and sinks: stored tables, landings, the watchlist, text exports and the history store."""
