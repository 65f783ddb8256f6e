"""Text to entries, line assembly, extraction, segmented running windows, numbering, rendering."""
