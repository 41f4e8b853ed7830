"""Jobs that write to the store: loading feeds, merging corrections and maintaining derived tables."""
