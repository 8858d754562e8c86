"""tunedeck: a Spark-native catalog and digest engine for music-release feeds.

Landed feed pages, track listings and artist lookups are normalised into seven
append-only catalog tables (albums, tracks, artists, artist_genre, album_artist,
album_track, track_artist).  Each collection day's additions become
popularity-ranked album and single cards, rendered as HTML digests and written
to outbox tables.  Everything is expressed with DataFrame operations so Spark
plans, partitions and shuffles the work.

Layout:
    sources/    readers for landed inputs and the catalog / outbox store
    functions/  column expressions (HTML escaping, ordering keys, ...)
    operators/  generic table operators (keep-first, anti-join append, audits,
                scalable row numbering, graph algorithms)
    plans/      the domain plans: staging, catalog, digest, audits, insights
    streaming/  Structured Streaming jobs over landed files
    jobs        one function per published job, taking (spark, landed_root)
"""

__version__ = "0.1.0"
