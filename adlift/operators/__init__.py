"""DataFrame -> DataFrame building blocks of the ingestion and comparison jobs."""
