"""chartwatch: playlist membership and artist popularity tracking on Spark.

The library turns daily landings of watched playlists (paged, nested JSON
documents) into flat credit rows, compares each playlist's complete snapshot
with its latest stored batch to label artists as arriving (``in``), leaving
(``out``) or staying (``stay``), keeps an artist popularity time series, and
answers history questions (latest state, date ranges, as-of lookups, churn,
trends) over both stored tables.

Every operator is a plain DataFrame-to-DataFrame function; reading and writing
happen at the edges (``chartwatch.sources``), whole jobs live in
``chartwatch.plans`` and the incremental job in ``chartwatch.streaming``.
"""

__all__ = ["schemas", "session"]
