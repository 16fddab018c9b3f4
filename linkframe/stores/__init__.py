"""Storage for records, buckets, links and entities, with key lookups and incremental updates."""
