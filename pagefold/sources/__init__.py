"""Sources: parallel scans of dump files and parsing of ``<page>`` elements."""
