"""Sources and sinks: topic archives, Kafka, mapping tables, writers."""
