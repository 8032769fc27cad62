"""Sources: landed tables, text and JSON-lines input, and Kafka."""
