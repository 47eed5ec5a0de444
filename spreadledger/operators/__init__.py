"""DataFrame-to-DataFrame operators: order books, ingestion health, warehouse, questions."""
