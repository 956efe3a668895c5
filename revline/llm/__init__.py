"""Training-data operators over text, vectors and web pages, and the queries that run them on whole tables."""
