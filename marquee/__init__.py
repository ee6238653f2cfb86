"""marquee: a Spark-native data engine for a title-recommendation service.

The package turns a catalog of titles, user ratings, crawled pages, a text
vector store and a click/view message log into features, profiles, a
co-occurrence graph, random walks, item and user vectors, nearest-neighbour
lists and ranked recommendations, all as DataFrame plans that Spark runs.

Layout:
    sources/    reading and writing tables, CSV files and the vector store
    functions/  column-level helpers (seeded hashing, HTML field extraction)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming ingestion of the message log
"""

__all__ = ["session"]
