"""Sources and sinks: feed fetching and parsing, layers and the serving table."""
