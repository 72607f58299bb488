"""Tables maintained by Structured Streaming. Late data is included, and restarts don't affect results."""
