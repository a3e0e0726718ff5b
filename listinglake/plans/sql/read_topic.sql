SELECT value, "partition", "offset" FROM listing_topic
