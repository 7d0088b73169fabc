"""Sources and sinks: landed tables, file/socket/Kafka streams, text and message sinks."""
