"""Input table readers, and decoders that parse fetched documents into typed rows."""
