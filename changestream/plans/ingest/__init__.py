"""Ingestion: publish the feed to the topic and parse topic messages into events."""
