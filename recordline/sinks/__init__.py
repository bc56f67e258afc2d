"""Writers: archives in three formats and per-topic message output."""
