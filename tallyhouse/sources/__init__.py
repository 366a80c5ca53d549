"""Data sources and sinks: exports, published releases, databases, files and logs."""
