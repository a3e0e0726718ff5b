"""Reading and writing: source documents, the listing topic, layer tables."""
