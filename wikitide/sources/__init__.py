"""Table readers, feed-line decoding and the stored tables."""
