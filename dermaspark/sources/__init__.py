"""Readers and writers: declared input schemas, typed ingest, dictionary text,
versioned catalog snapshots and JSON record export."""
