"""Graph analytics on plays: visitors linked by shared IP addresses, and videos linked by shared visitors."""
