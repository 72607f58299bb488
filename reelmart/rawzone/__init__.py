"""The raw zone: unmodified JSON from the API, partitioned by dataset, video and record date."""
