"""Sources and sinks: typed table reads, service payloads, the readings feed and the warehouse."""
