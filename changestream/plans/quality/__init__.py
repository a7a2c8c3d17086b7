"""Data quality audits of the feed, the topic and the events."""
