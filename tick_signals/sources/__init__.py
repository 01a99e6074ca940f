"""Sources and sinks: landed tables, the tick topic, the signal table."""
