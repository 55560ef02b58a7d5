"""Jobs for the feed's messages, saved dumps, archive and delivery health."""
