"""TF-IDF term search, cosine search and nearest neighbours over (doc_id, text) documents."""
