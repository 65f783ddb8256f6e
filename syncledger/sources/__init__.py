"""Sources of log text (folders of gzipped objects, object tables) and table sinks."""
