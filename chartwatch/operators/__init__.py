"""DataFrame-to-DataFrame operators: landings, look-ups, snapshots, diff, history and reports."""
