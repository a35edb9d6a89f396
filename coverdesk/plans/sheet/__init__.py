"""The intake sheet that analysts use to track their requests, ingested as row versions."""
