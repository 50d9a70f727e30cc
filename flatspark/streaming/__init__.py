"""Incremental intake: deliveries are read as a stream and processed once each."""
