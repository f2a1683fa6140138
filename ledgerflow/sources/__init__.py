"""Sources and sinks: landed tables, stored layers, CSV lines, zip archives, the counter file."""
