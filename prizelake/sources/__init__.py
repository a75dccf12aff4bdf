"""Sources and sinks: landed tables, decoders for the feed, the lookup and
the genre page, and the lake and catalog writers."""
