"""Readers of the inputs (tables, raw log lines, dictionaries, stop words,
geocoder answers) and the sinks that write results."""
